-- uses: routed_records
SELECT * FROM routed_records
