-- uses: access_rows
SELECT message_id, ts, host, access_user, access_method, access_path, access_code,
       TRY_CAST(access_size AS INT) AS access_size, access_referer, access_agent
FROM access_rows
