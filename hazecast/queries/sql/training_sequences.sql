SELECT *, list_count(flatten(x)) = 576 AS complete
FROM (SELECT location, time,
             list(channels) OVER (series RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS x,
             list(channels[1]) OVER (
                 series RANGE BETWEEN INTERVAL 1 HOURS FOLLOWING AND INTERVAL 24 HOURS FOLLOWING) AS y
      FROM feature_lists
      WINDOW series AS (PARTITION BY location ORDER BY time))
WHERE len(x) = 24 AND len(y) = 24
