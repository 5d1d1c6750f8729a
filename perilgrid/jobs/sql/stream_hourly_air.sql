SELECT country, parameter, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
    avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT DISTINCT location_id, country, parameter, reading_time, value FROM openaq_readings)
WHERE location_id IS NOT NULL AND reading_time IS NOT NULL AND value >= 0 AND NOT isnan(value)
GROUP BY ALL
