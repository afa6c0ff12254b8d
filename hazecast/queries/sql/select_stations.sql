SELECT location_id, count(DISTINCT sensor.id) AS pm25_sensors
FROM (SELECT id AS location_id, coordinates, unnest(sensors) AS sensor FROM station_catalog)
WHERE coordinates.latitude BETWEEN 37.1897 AND 38.2033
  AND coordinates.longitude BETWEEN -122.6445 AND -121.5871
  AND sensor.parameter.id = 2
GROUP BY location_id
