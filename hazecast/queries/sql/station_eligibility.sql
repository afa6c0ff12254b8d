SELECT location, hours, coalesce(matches, 0) AS matched_hours, distance_mi,
       coalesce(anchors, 0) AS samples,
       CASE WHEN hours <= 1000 THEN 'short_history'
            WHEN distance_mi IS NULL OR distance_mi >= 3 THEN 'no_near_cell'
            WHEN samples = 0 THEN 'no_unbroken_run'
            ELSE 'used' END AS verdict
FROM station_names
JOIN station_weather_cells USING (location)
LEFT JOIN (SELECT location, count(*) AS matches FROM matched_hours GROUP BY location) USING (location)
LEFT JOIN (SELECT location, count(*) AS anchors FROM training_sequences GROUP BY location) USING (location)
