-- Every non-empty line of every file. Line 0 is the header.
SELECT file_id,
       line_no - 1 AS record_no,
       (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote,
       list_transform(
           regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT file_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
            FROM archive_files))
