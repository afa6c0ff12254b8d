-- Fragment: the select list that unpacks a judged payload into one row per entry.
w_lat, w_lon, unnest(times) AS time, w_elevation, generate_subscripts(times, 1) AS entry_no,
unnest(variables[1]) AS temperature_2m,
unnest(variables[2]) AS relative_humidity_2m,
unnest(variables[3]) AS precipitation,
unnest(variables[4]) AS rain,
unnest(variables[5]) AS snowfall,
unnest(variables[6]) AS cloud_cover,
unnest(variables[7]) AS wind_speed_10m,
unnest(variables[8]) AS wind_direction_10m
