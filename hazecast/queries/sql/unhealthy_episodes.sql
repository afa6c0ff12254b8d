SELECT location, start_time, end_time, hours, mean_value, pm25 AS peak_value, label AS peak_label
FROM (SELECT location, min(time) AS start_time, max(time) AS end_time, count(*) AS hours,
             avg(value) AS mean_value, max(value) AS pm25
      FROM (SELECT *, time - to_hours(row_number() OVER (PARTITION BY location ORDER BY time)) AS spell
            FROM hourly_readings WHERE preferred AND value > 35.4)
      GROUP BY location, spell)
LEFT JOIN LATERAL (${aqi_of_level}) ON true
