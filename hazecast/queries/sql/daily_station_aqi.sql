SELECT location, day, hours, pm25 AS mean_value, peak_value, peak_time, aqi, label
FROM (SELECT location, time::DATE AS day, count(*) AS hours,
             round(sum(round(value * 1e9)) / count(*) / 1e3) / 1e6 AS pm25,
             max(value) AS peak_value, first(time ORDER BY value DESC, time) AS peak_time
      FROM hourly_readings
      WHERE preferred
      GROUP BY location, day)
LEFT JOIN LATERAL (${aqi_of_level}) ON true
