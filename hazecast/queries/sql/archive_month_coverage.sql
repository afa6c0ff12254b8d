SELECT location_id,
       make_date(2024, folder_month, 1) AS month_start,
       count(ingest_seq) AS readings,
       count(*) FILTER (landed_at >= TIMESTAMP '2025-01-15') AS late_readings
FROM (SELECT location_id, unnest(range(1, 13)) AS folder_month FROM select_stations)
LEFT JOIN (SELECT * FROM readings WHERE parameter = 'pm25' AND folder_year = 2024)
    USING (location_id, folder_month)
GROUP BY ALL
