WITH payloads AS (SELECT * FROM weather_archive)
${judge_payloads}
