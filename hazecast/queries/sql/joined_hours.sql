SELECT location, time, value, aq_lat, aq_lon, aq_lat - w_lat AS lat_diff, aq_lon - w_lon AS lon_diff,
       distance_mi, w_elevation, temperature_2m, relative_humidity_2m, precipitation, rain, snowfall,
       cloud_cover, wind_speed_10m, wind_direction_10m
FROM matched_hours
WHERE hours > 1000 AND distance_mi < 3
