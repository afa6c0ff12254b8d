-- Every station's hours that have weather at its cell, before the history and distance rules.
SELECT *
FROM (SELECT location, time, value FROM hourly_readings WHERE preferred)
JOIN station_names USING (location)
JOIN station_weather_cells USING (location)
JOIN weather_hours USING (w_lat, w_lon, time)
