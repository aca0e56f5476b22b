-- uses: access_rows
SELECT *,
       date_trunc('minute', ts) AS minute_start,
       string_split(access_path, '?')[1] AS page,
       CASE WHEN starts_with(access_referer, 'https://www.site.example/')
            THEN string_split(access_referer[length('https://www.site.example/'):], '?')[1]
       END AS from_page
FROM access_rows
WHERE ts IS NOT NULL
