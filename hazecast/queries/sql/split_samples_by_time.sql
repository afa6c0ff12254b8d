SELECT location, time,
       CASE WHEN time <= train_end THEN 'train'
            WHEN time > train_end + INTERVAL 47 HOURS AND time <= validation_end THEN 'validation'
            WHEN time > validation_end + INTERVAL 47 HOURS THEN 'test'
            ELSE 'unused' END AS split
FROM (SELECT *, min(if(100 * so_far >= 64 * total, time, NULL)) OVER () AS train_end,
                min(if(100 * so_far >= 80 * total, time, NULL)) OVER () AS validation_end
      FROM (SELECT location, time, count(*) OVER (ORDER BY time) AS so_far, count(*) OVER () AS total
            FROM training_sequences))
