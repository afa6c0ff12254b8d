WITH reported AS (
    SELECT DISTINCT ON (place_id, time) place_id, aq_lat AS to_lat, aq_lon AS to_lon,
           local_time[:19]::TIMESTAMP AS time, least(greatest(pm25, 0), 100) AS feed
    FROM request_history JOIN geocode_requests USING (request_id) JOIN distinct_requests USING (request_id)
    WHERE pm25 IS NOT NULL
    ORDER BY requested_at DESC, request_id DESC, dt DESC, item_no DESC
), partners AS (
    SELECT DISTINCT ON (place_id, time) *
    FROM (SELECT place_id, time, location, value, ${miles_between} AS distance_mi
          FROM reported JOIN hourly_readings USING (time)
          WHERE preferred AND aq_lat BETWEEN to_lat - 0.1 AND to_lat + 0.1)
    WHERE distance_mi < 3
    ORDER BY distance_mi, location
)
SELECT date_trunc('month', time)::DATE AS month_start, count(*) AS feed_values, count(value) AS pairs,
       count(DISTINCT location) AS stations, avg(feed - value) AS bias, sqrt(avg((feed - value) ** 2)) AS rmse,
       if(count(DISTINCT value) > 1 AND count(DISTINCT feed) FILTER (value IS NOT NULL) > 1,
          corr(feed, value), NULL) AS correlation
FROM reported LEFT JOIN partners USING (place_id, time)
GROUP BY month_start
