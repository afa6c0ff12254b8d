SELECT location, count(*) AS readings, count(DISTINCT time) AS hours_estimate,
       hours_estimate > 1000 AS likely_enough
FROM pm25_readings
WHERE location IS NOT NULL AND time IS NOT NULL
GROUP BY location
