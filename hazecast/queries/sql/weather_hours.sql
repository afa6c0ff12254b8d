SELECT * EXCLUDE (payload_id, fetched_at, entry_no)
FROM (SELECT payload_id, fetched_at, ${payload_entries} FROM archived_payloads WHERE status = 'ok')
WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w_lat, w_lon, time
                           ORDER BY fetched_at DESC, payload_id DESC, entry_no) = 1
