SELECT location, time, list((entry - mean) / scale ORDER BY channel_no) AS z
FROM (SELECT location, time, unnest(channels) AS entry, generate_subscripts(channels, 1) - 1 AS channel_no
      FROM feature_lists)
JOIN fit_scaler USING (channel_no)
GROUP BY location, time
