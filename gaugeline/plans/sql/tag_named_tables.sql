-- uses: tagged_records
SELECT record_id,
       split_part(record_tag, '.', 2) AS target_database,
       split_part(record_tag, '.', 3) AS target_table,
       if(record IS NULL, 'failed', 'stored') AS status,
       emitted_at, payload
FROM tagged_records
WHERE record_tag SIMILAR TO 'td\.[^.]+\.[^.]+'
