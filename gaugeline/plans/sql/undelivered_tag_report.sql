-- uses: routed_records
SELECT record_tag, destination AS reason, count(*) AS records, min(emitted_at) AS first_seen,
       max(emitted_at) AS last_seen, max(record_id) AS example_record_id
FROM routed_records JOIN tagged_records USING (record_id)
WHERE destination IN ('rejected', 'dropped', 'unmatched')
GROUP BY ALL
