SELECT location_id, folder_year, folder_month,
       count(*) AS readings,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_values,
       count(*) FILTER (value < 0) AS below_zero,
       count(*) FILTER (value > 100 AND NOT isnan(value)) AS above_100,
       count(*) FILTER (lat < 0 OR (lon > 0 AND NOT isnan(lon))) AS wrong_sign,
       count(*) FILTER (location IS NULL) AS nameless,
       count(*) FILTER (wall_clock IS NULL) AS bad_time,
       count(datetime) - count(DISTINCT datetime) AS repeats
FROM pm25_readings
GROUP BY ALL
