-- Each distinct request with the first lookup that fails for it.
SELECT *, CASE WHEN place_id IS NULL THEN 'no_address'
               WHEN request_id NOT IN (SELECT request_id FROM request_history) THEN 'no_history'
               WHEN request_id NOT IN (SELECT request_id FROM request_features) THEN 'no_weather'
               ELSE 'ok' END AS status
FROM distinct_requests JOIN geocode_requests USING (request_id)
