SELECT location, aq_lat, aq_lon,
       list_sort(list(DISTINCT own_name)) AS names, count(DISTINCT own_name) AS name_count,
       count(DISTINCT time) AS hours, min(time) AS first_time, max(time) AS last_time
FROM hourly_readings
GROUP BY location, aq_lat, aq_lon
