WITH scaler AS (
    SELECT model_name, list(mean ORDER BY channel_no) AS means, list(scale ORDER BY channel_no) AS scales
    FROM model_scalers GROUP BY model_name
), horizons AS (
    SELECT model_name, horizon, list(weight ORDER BY row_no) FILTER (tensor = 'kernel') AS kernel,
           max(weight) FILTER (tensor = 'bias') AS bias
    FROM (SELECT *, unnest(weights) AS weight, generate_subscripts(weights, 1)::INT AS horizon FROM model_weights)
    GROUP BY model_name, horizon
), inputs AS MATERIALIZED (
    SELECT model_name, location, time AS origin, y, means, scales,
           list_transform(flatten(x), lambda v, i: (v - means[(i - 1) % 24 + 1]) / scales[(i - 1) % 24 + 1]) AS z
    FROM (SELECT *, 'linear' AS model_name FROM training_sequences WHERE complete) JOIN scaler USING (model_name)
)
SELECT location, origin, horizon, origin + to_hours(horizon) AS time,
       (list_dot_product(z, kernel) + bias) * scales[1] + means[1] AS predicted, y[horizon] AS actual
FROM inputs JOIN horizons USING (model_name)
