SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_dropped
FROM (SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS rows_left FROM readings
      UNION ALL SELECT 2, 'pm25', count(*) FROM pm25_readings
      UNION ALL SELECT 3, 'positioned', count(*) FROM positioned_readings
      UNION ALL SELECT 4, 'deduplicated', count(*) FROM located_readings
      UNION ALL SELECT 5, 'local_time', count(time) FROM positioned_readings WHERE copy_no = 1
      UNION ALL SELECT 6, 'hourly', count(*) FROM hourly_readings
      UNION ALL SELECT 7, 'preferred', count(*) FROM hourly_readings WHERE preferred
      UNION ALL SELECT 8, 'long_history', coalesce(sum(hours), 0)::BIGINT FROM station_names WHERE hours > 1000
      UNION ALL SELECT 9, 'with_weather', count(*) FROM matched_hours WHERE hours > 1000
      UNION ALL SELECT 10, 'near_cell', count(*) FROM joined_hours)
