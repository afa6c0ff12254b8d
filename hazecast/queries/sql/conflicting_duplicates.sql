SELECT arg_min(ingest_seq, copy_no) AS ingest_seq,
       arg_min(location, copy_no) AS location,
       datetime,
       arg_min(clamped, copy_no) AS kept_value,
       count(*) AS candidates,
       count(DISTINCT location_id) AS location_ids,
       min(clamped) AS low,
       max(clamped) AS high
FROM positioned_readings
GROUP BY aq_lat, aq_lon, datetime
HAVING low < high
