SELECT request_id, place_id,
       round_even(lat * 1e6, 0) / 1e6 AS aq_lat, round_even(lon * 1e6, 0) / 1e6 AS aq_lon
FROM (SELECT request_id, ${address_key} AS wanted FROM distinct_requests)
LEFT JOIN (SELECT *, ${address_key} AS known FROM gazetteer WHERE isfinite(lat) AND isfinite(lon))
    ON wanted = known
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place_id) = 1
