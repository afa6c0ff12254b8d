-- The PM2.5 readings with trimmed name, clamped value, wall clock and nearest hour.
SELECT * REPLACE (nullif(regexp_replace(location, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location),
       if(value IS NULL OR isnan(value), 0, least(greatest(value, 0), 100)) AS clamped,
       if(regexp_full_match(datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d-0[78]:00'),
          try_strptime(datetime[:19], '%Y-%m-%dT%H:%M:%S'), NULL) AS wall_clock,
       make_timestamp(round_even(epoch(wall_clock) / 3600, 0)::BIGINT * 3600000000) AS time,
       abs(epoch(wall_clock) - epoch(time)) AS seconds_off
FROM readings
WHERE parameter = 'pm25'
