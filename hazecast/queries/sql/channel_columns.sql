-- Fragment: the select list of the 24 channels.
value, aq_lat, aq_lon, lat_diff, lon_diff, distance_mi, temperature_2m, relative_humidity_2m,
precipitation, rain, snowfall, cloud_cover, w_elevation, wind_speed_10m,
sin(2 * pi() * month(time) / 12) AS month_sin,
cos(2 * pi() * month(time) / 12) AS month_cos,
sin(2 * pi() * hour(time) / 24) AS hour_sin,
cos(2 * pi() * hour(time) / 24) AS hour_cos,
sin(2 * pi() * (isodow(time) - 1) / 7) AS dayofweek_sin,
cos(2 * pi() * (isodow(time) - 1) / 7) AS dayofweek_cos,
sin(2 * pi() * dayofyear(time) / 365) AS dayofyear_sin,
cos(2 * pi() * dayofyear(time) / 365) AS dayofyear_cos,
cos(2 * pi() * wind_direction_10m / 360) AS wind_direction_10m_cos,
sin(2 * pi() * wind_direction_10m / 360) AS wind_direction_10m_sin
