SELECT * REPLACE (make_timestamp(epoch_us(emitted_at)) AS emitted_at),
       CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS record
FROM collector_records
