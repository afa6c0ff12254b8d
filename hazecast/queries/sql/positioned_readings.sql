-- The readings of names that have a position. Of duplicates, copy 1 is the one that is kept.
SELECT *, row_number() OVER (PARTITION BY aq_lat, aq_lon, datetime
                             ORDER BY location_id, ingest_seq) AS copy_no
FROM pm25_readings JOIN station_centroids USING (location)
WHERE aq_lat IS NOT NULL AND aq_lon IS NOT NULL
