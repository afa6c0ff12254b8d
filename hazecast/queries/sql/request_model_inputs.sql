WITH scaled AS (
    SELECT request_id, time, channel_no, (entry - mean) / scale AS observed,
           epoch(time) / 3600 AS step, if(entry IS NULL, NULL, step) AS known_step
    FROM request_entries JOIN model_scalers USING (channel_no)
    WHERE model_name = 'lstm_current'
), input_hours AS (
    SELECT request_id, time, list(z ORDER BY channel_no) AS channels,
           count(z) AS known, count(z) - count(observed) AS added
    FROM (SELECT *, ${filled_entry} AS z FROM scaled
          WINDOW series AS (PARTITION BY request_id, channel_no ORDER BY step))
    GROUP BY request_id, time
)
SELECT request_id, max(time) AS origin, list(channels ORDER BY time) AS x,
       sum(added)::INT AS filled, sum(known) = 576 AS complete
FROM input_hours
GROUP BY request_id
