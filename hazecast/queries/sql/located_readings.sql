SELECT ingest_seq, location_id, location, datetime, aq_lat, aq_lon, clamped AS value
FROM positioned_readings
WHERE copy_no = 1
