SELECT channel_no::INT AS channel_no, channel, count(entry) AS n,
       if(min(entry) = max(entry), min(entry), favg(entry)) AS mean,
       if(min(entry) < max(entry), stddev_pop(entry), 1) AS scale
FROM (SELECT unnest(names) AS channel, generate_subscripts(names, 1) - 1 AS channel_no
      FROM (SELECT ['value', 'aq_lat', 'aq_lon', 'lat_diff', 'lon_diff', 'distance_mi', 'temperature_2m',
                    'relative_humidity_2m', 'precipitation', 'rain', 'snowfall', 'cloud_cover',
                    'w_elevation', 'wind_speed_10m', 'month_sin', 'month_cos', 'hour_sin', 'hour_cos',
                    'dayofweek_sin', 'dayofweek_cos', 'dayofyear_sin', 'dayofyear_cos',
                    'wind_direction_10m_cos', 'wind_direction_10m_sin'] AS names))
LEFT JOIN (SELECT unnest(channels) AS entry, generate_subscripts(channels, 1) - 1 AS channel_no
           FROM feature_lists) USING (channel_no)
GROUP BY channel_no, channel
