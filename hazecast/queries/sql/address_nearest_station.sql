WITH pairs AS (
    SELECT place_id, location, ${miles_between} AS distance_mi
    FROM station_names
    JOIN (SELECT place_id, lat AS to_lat, lon AS to_lon FROM gazetteer WHERE isfinite(lon))
        ON to_lat BETWEEN aq_lat - 0.05 AND aq_lat + 0.05
)
SELECT place_id, location, distance_mi
FROM gazetteer LEFT JOIN (SELECT * FROM pairs WHERE distance_mi < 3) USING (place_id)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_mi, location) = 1
