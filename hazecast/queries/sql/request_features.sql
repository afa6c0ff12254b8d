WITH payloads AS (
    SELECT * FROM weather_responses
), answers AS (
    SELECT DISTINCT ON (request_id) * FROM (${judge_payloads}) WHERE status = 'ok' ORDER BY attempt, payload_id
), entries AS (
    SELECT DISTINCT ON (request_id, time) *, w_lat AS to_lat, w_lon AS to_lon
    FROM (SELECT request_id, ${payload_entries} FROM answers)
    ORDER BY entry_no
), input_hours AS (
    SELECT *, aq_lat - w_lat AS lat_diff, aq_lon - w_lon AS lon_diff, ${miles_between} AS distance_mi
    FROM request_history_grid
    JOIN geocode_requests USING (request_id)
    LEFT JOIN entries USING (request_id, time)
    WHERE step > 24 AND request_id IN (SELECT request_id FROM answers)
)
SELECT request_id, time, list_value(*COLUMNS(* EXCLUDE (request_id, time))) AS channels
FROM (SELECT request_id, time, ${channel_columns} FROM input_hours)
