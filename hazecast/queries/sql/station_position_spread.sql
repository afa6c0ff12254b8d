SELECT location,
       count(DISTINCT location_id) AS location_ids,
       count(DISTINCT (to_lat, to_lon)) FILTER (miles IS NOT NULL) AS positions,
       max(miles) AS max_miles,
       avg(miles) AS mean_miles
FROM (SELECT *, ${miles_between} AS miles
      FROM (SELECT *, if(isfinite(lat), abs(lat), NULL) AS to_lat,
                      if(isfinite(lon), -abs(lon), NULL) AS to_lon
            FROM positioned_readings))
GROUP BY location
