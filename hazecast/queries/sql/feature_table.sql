SELECT location, time, ${channel_columns}
FROM joined_hours
