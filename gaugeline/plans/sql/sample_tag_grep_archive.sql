-- uses: tagged_records
SELECT record_id, record_tag, emitted_at, record ->> '$.message' AS message, payload
FROM tagged_records
WHERE split_part(record_tag, '.', 1) = 'sample' AND contains(message, 'sample')
