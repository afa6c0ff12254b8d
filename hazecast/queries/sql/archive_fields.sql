-- Every record with its fields picked by header name, and whether it is bad.
SELECT file_id,
       record.record_no,
       record.fields[list_position(header.fields, 'location')] AS location,
       record.fields[list_position(header.fields, 'datetime')] AS datetime,
       record.fields[list_position(header.fields, 'lat')] AS lat,
       record.fields[list_position(header.fields, 'lon')] AS lon,
       record.fields[list_position(header.fields, 'parameter')] AS parameter,
       record.fields[list_position(header.fields, 'value')] AS value,
       record.open_quote
           OR len(record.fields) <> len(header.fields)
           OR len(list_filter([lat, lon, value],
                  lambda n: NOT regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) > 0 AS bad
FROM archive_lines record JOIN archive_lines header USING (file_id)
WHERE header.record_no = 0 AND record.record_no > 0
