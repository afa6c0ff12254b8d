SELECT ingest_seq, aqi, label
FROM (SELECT ingest_seq, value AS pm25 FROM readings WHERE parameter = 'pm25')
LEFT JOIN LATERAL (${aqi_of_level}) ON true
