SELECT file_id,
       location_id,
       CASE WHEN issue > 1 THEN 'replaced'
            WHEN file_name NOT LIKE '%.csv.gz' THEN 'ignored'
            WHEN header IS NULL THEN 'unreadable'
            WHEN bad > 0 THEN 'malformed'
            ELSE 'ok' END AS status,
       if(status IN ('malformed', 'ok'), coalesce(total, 0), NULL) AS records,
       if(status IN ('malformed', 'ok'), coalesce(bad, 0), NULL) AS bad_records
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, folder_year, folder_month, file_name
                                   ORDER BY landed_at DESC, file_id DESC) AS issue
      FROM archive_files)
LEFT JOIN (SELECT file_id, fields AS header FROM archive_lines WHERE record_no = 0) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS total, count(*) FILTER (bad) AS bad
           FROM archive_fields GROUP BY file_id) USING (file_id)
