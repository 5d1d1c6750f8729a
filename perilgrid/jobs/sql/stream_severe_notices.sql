WITH severe AS (
    SELECT *, 'usgs_' || event_id AS hazard_id, magnitude >= 7 AS critical
    FROM usgs_earthquakes
    WHERE magnitude >= 6 AND NOT isnan(magnitude)
    UNION ALL BY NAME
    SELECT *, 'firms_' || event_id AS hazard_id, frp > 100 AND NOT isnan(frp) AS critical
    FROM firms_fires
    WHERE confidence = 'high'
    UNION ALL BY NAME
    SELECT *, 'openaq_' || location_id || '_' || parameter || '_'
        || strftime(reading_time, '%Y%m%d%H%M%S') AS hazard_id, value > 250 AS critical
    FROM openaq_readings
    WHERE parameter = 'pm25' AND value > 150 AND NOT isnan(value)
)
SELECT hazard_id, if(critical, 'critical', 'high') AS severity_level, source,
    min(_loaded_at) AS noticed_at
FROM severe
WHERE hazard_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
