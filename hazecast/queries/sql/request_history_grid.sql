WITH items AS (
    SELECT *, local_time[:19]::TIMESTAMP AS time FROM request_history
), spine AS (
    SELECT request_id, step::INT AS step, origin - to_hours(48 - step) AS time
    FROM (SELECT request_id, arg_max(time, dt) AS origin, unnest(range(1, 49)) AS step
          FROM items GROUP BY request_id)
)
SELECT request_id, step, time, observed, ${filled_entry} AS value
FROM (SELECT DISTINCT ON (request_id, step) *, pm25 AS observed, if(pm25 IS NULL, NULL, step) AS known_step
      FROM spine LEFT JOIN items USING (request_id, time)
      ORDER BY dt DESC, item_no DESC)
WINDOW series AS (PARTITION BY request_id ORDER BY step)
