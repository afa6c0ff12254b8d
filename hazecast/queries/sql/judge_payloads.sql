-- Fragment: each row of the relation "payloads" with its status, cell, times and variables.
SELECT * EXCLUDE (body, doc, arrays),
       list_transform(arrays, lambda a: try_cast(a AS DOUBLE[])) AS variables,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'refused'
            WHEN w_lat IS NULL OR w_lon IS NULL OR json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
                 OR len(list_filter(arrays,
                        lambda a: NOT regexp_full_match(a, 'null|\[((null|[-+.\deE]+),?)*\]'))) > 0
                 THEN 'malformed'
            WHEN len(list_filter(variables, lambda v: len(v) <> len(times))) > 0 THEN 'ragged'
            ELSE 'ok' END AS status
FROM (SELECT *,
             try_cast((doc -> 'latitude')::VARCHAR AS DOUBLE) AS w_lat,
             try_cast((doc -> 'longitude')::VARCHAR AS DOUBLE) AS w_lon,
             try_cast((doc -> 'elevation')::VARCHAR AS DOUBLE) AS w_elevation,
             list_transform(doc ->> '$.hourly.time[*]', lambda t: try_strptime(t, '%Y-%m-%dT%H:%M')) AS times,
             json_extract(doc -> 'hourly', [
                 'temperature_2m', 'relative_humidity_2m', 'precipitation', 'rain', 'snowfall',
                 'cloud_cover', 'wind_speed_10m', 'wind_direction_10m']) AS arrays
      FROM (SELECT *, try_cast(body AS JSON) AS doc FROM payloads))
