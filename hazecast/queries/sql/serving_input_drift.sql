SELECT channel_no, channel, mean AS train_mean, scale AS train_scale,
       count(entry) AS n, avg(entry) AS serve_mean, stddev_pop(entry) AS serve_deviation,
       (serve_mean - mean) / scale AS shift,
       count(*) FILTER (abs(entry - mean) > 3 * scale) AS outliers
FROM fit_scaler LEFT JOIN request_entries USING (channel_no)
GROUP BY channel_no, channel, mean, scale
