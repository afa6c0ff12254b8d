WITH pairs AS (
    SELECT location, to_lat AS w_lat, to_lon AS w_lon, ${miles_between} AS distance_mi
    FROM station_names
    JOIN (SELECT DISTINCT w_lat AS to_lat, w_lon AS to_lon FROM weather_hours)
        ON to_lat BETWEEN aq_lat - 0.2 AND aq_lat + 0.2
)
SELECT location, w_lat, w_lon, distance_mi
FROM station_names LEFT JOIN (SELECT * FROM pairs WHERE distance_mi < 10) USING (location)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY distance_mi, w_lat, w_lon) = 1
