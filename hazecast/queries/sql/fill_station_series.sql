SELECT location,
       time + to_hours(step) AS time,
       if(step = 0, value, value + (next_value - value) * step / span) AS value,
       if(step = 0, 0, span - 1) AS hole_hours
FROM (SELECT *, unnest(range(span)) AS step
      FROM (SELECT location, time, value, lead(value) OVER series AS next_value,
                   coalesce(date_diff('hour', time, lead(time) OVER series), 1) AS span
            FROM hourly_readings
            WHERE preferred
            WINDOW series AS (PARTITION BY location ORDER BY time)))
