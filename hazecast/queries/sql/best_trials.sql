WITH runs AS (
    SELECT job_id, trial, run, min(val_loss) FILTER (isfinite(val_loss)) AS lowest,
           first(params ORDER BY epoch) AS params
    FROM training_logs WHERE phase = 'search' GROUP BY job_id, trial, run
)
SELECT job_id, trial, score, runs, params.units, params.dropout, params.learning_rate
FROM (SELECT job_id, trial, round(avg(lowest), 8) AS score, count(lowest) AS runs,
             first(params ORDER BY run) AS params
      FROM runs GROUP BY job_id, trial)
WHERE runs > 0
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY score, trial) = 1
