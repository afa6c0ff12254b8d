WITH loaded AS (
    SELECT DISTINCT ON (location_id, parameter, datetime) * FROM readings ORDER BY ingest_seq
), delivered AS (
    SELECT DISTINCT ON (location_id, parameter, datetime) *
    FROM archive_records JOIN (SELECT file_id, landed_at FROM archive_files) USING (file_id)
    ORDER BY landed_at DESC, file_id DESC, record_no
)
SELECT location_id, parameter, datetime,
       nullif(if(file_id IS NULL, loaded.value, delivered.value), 'NaN'::DOUBLE) AS value,
       ingest_seq, file_id
FROM loaded FULL JOIN delivered USING (location_id, parameter, datetime)
WHERE parameter IS NOT NULL AND datetime IS NOT NULL
