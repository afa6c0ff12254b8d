SELECT channel_no::INT AS channel_no, horizon::INT AS horizon, count(entry) AS n,
       if(min(entry) < max(entry) AND min(target) < max(target), corr(entry, target), NULL) AS correlation
FROM (SELECT range // 24 AS channel_no, range % 24 + 1 AS horizon FROM range(576))
LEFT JOIN (SELECT channel_no, entry, unnest(y) AS target, generate_subscripts(y, 1) AS horizon
           FROM (SELECT y, unnest(x[24]) AS entry, generate_subscripts(x[24], 1) - 1 AS channel_no
                 FROM training_sequences)
           WHERE entry IS NOT NULL) USING (channel_no, horizon)
GROUP BY channel_no, horizon
