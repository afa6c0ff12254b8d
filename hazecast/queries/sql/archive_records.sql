SELECT file_id, record_no::INT AS record_no, location_id, location, datetime,
       try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon,
       parameter, try_cast(value AS DOUBLE) AS value
FROM archive_fields JOIN archive_file_audit USING (file_id)
WHERE status = 'ok'
