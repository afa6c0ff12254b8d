SELECT *,
       date_diff('hour', lag(run_end) OVER (PARTITION BY location ORDER BY run_start), run_start) AS gap_hours,
       greatest(hours - 47, 0) AS anchors
FROM (SELECT location, min(time) AS run_start, max(time) AS run_end, count(*) AS hours
      FROM (SELECT *, time - to_hours(row_number() OVER (PARTITION BY location ORDER BY time)) AS run
            FROM joined_hours)
      GROUP BY location, run)
