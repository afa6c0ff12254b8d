SELECT location,
       round_even(avg(if(isfinite(lat), abs(lat), NULL)) * 1e6, 0) / 1e6 AS aq_lat,
       -round_even(avg(if(isfinite(lon), abs(lon), NULL)) * 1e6, 0) / 1e6 AS aq_lon,
       count(*) AS readings
FROM pm25_readings
WHERE location IS NOT NULL
GROUP BY location
