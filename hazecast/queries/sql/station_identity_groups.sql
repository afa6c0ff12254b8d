WITH RECURSIVE uses AS (
    SELECT DISTINCT location_id, location, aq_lat, aq_lon
    FROM pm25_readings JOIN station_centroids USING (location)
), links AS (
    SELECT a.location_id AS source, b.location_id AS target
    FROM uses a JOIN uses b ON a.location = b.location OR (a.aq_lat = b.aq_lat AND a.aq_lon = b.aq_lon)
), reachable(source, target) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.source, links.target FROM reachable JOIN links ON reachable.target = links.source
)
SELECT source AS location_id, min(target) AS group_id,
       count(DISTINCT target) AS group_size, count(DISTINCT location) AS group_names
FROM reachable JOIN uses ON target = uses.location_id
GROUP BY source
