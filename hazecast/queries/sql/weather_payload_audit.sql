SELECT payload_id, status, w_lat, w_lon, entries, missing_values
FROM (SELECT payload_id, status FROM archived_payloads)
LEFT JOIN (SELECT payload_id, w_lat, w_lon, len(times) AS entries,
                  8 * entries - list_count(flatten(variables)) AS missing_values
           FROM archived_payloads WHERE status = 'ok') USING (payload_id)
