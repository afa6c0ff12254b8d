-- One row per request, input hour and channel.
SELECT request_id, time, unnest(channels) AS entry, generate_subscripts(channels, 1) - 1 AS channel_no
FROM request_features
