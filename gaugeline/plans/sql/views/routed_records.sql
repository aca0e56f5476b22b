-- uses: tagged_records
SELECT record_id,
       CASE WHEN record IS NULL THEN record_tag
            WHEN record_tag = 'sensor.resource' THEN 'sensor.resource.full'
            WHEN record_tag = 'apache.test' THEN 'apache.access.full'
            ELSE record_tag END AS final_tag,
       CASE WHEN record IS NULL THEN 'rejected'
            WHEN final_tag SIMILAR TO 'td\.[^.]+\.[^.]+' THEN 'analytics'
            WHEN split_part(final_tag, '.', 1) = 'debug' THEN 'console'
            WHEN split_part(final_tag, '.', 1) = 'sample' THEN 'sample_file'
            WHEN final_tag = 'sensor.data'
                THEN if((record ->> '$.main') <> '', 'sensor-data', 'dropped')
            WHEN final_tag SIMILAR TO 'sensor\.resource\.[^.]+' THEN 'tp-server-metrics'
            WHEN final_tag = 'apache.test.full' THEN 'access_file'
            WHEN final_tag = 'apache.access.full' THEN 'tp-apache-access'
            ELSE 'unmatched' END AS destination,
       CASE WHEN final_tag <> record_tag THEN strftime(emitted_at, '%Y/%m/%d %H:%M:%S') END AS stamp
FROM tagged_records
