-- Fragment: a lateral subquery with the index and label of the outer column pm25.
SELECT round_even((aqi_high - aqi_low) / (high - low) * (greatest(pm25, 0) - low) + aqi_low, 0)::INT AS aqi,
       label
FROM (VALUES (0e0, 9e0, 0, 50, 'Good'),
             (9e0, 35.4e0, 50, 100, 'Moderate'),
             (35.4e0, 55.4e0, 100, 150, 'Unhealthy for Sensitive Groups'),
             (55.4e0, 125.4e0, 150, 200, 'Unhealthy'),
             (125.4e0, 225.4e0, 200, 300, 'Very Unhealthy'),
             (225.4e0, 10000e0, 300, 10000, 'Hazardous')) bands(low, high, aqi_low, aqi_high, label)
WHERE (pm25 > low OR low = 0) AND pm25 <= high
