-- uses: bronze_usgs silver_hazard_events
WITH findings AS (
    SELECT source, hazard_id, latitude, longitude, severity_level, unnest([
        CASE WHEN hazard_id IS NULL THEN 'hazard_id_not_null' END,
        CASE WHEN event_date IS NULL THEN 'event_date_not_null' END,
        CASE WHEN severity_level NOT IN ('low', 'medium', 'high', 'critical')
            THEN 'severity_level_accepted' END,
        CASE WHEN abs(latitude) > 90 THEN 'latitude_range' END,
        CASE WHEN abs(longitude) > 180 THEN 'longitude_range' END,
        CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates_valid' END
    ]) AS check_name
    FROM silver_hazard_events
)
SELECT check_name, source, hazard_id, latitude, longitude,
    CASE check_name WHEN 'latitude_range' THEN latitude WHEN 'longitude_range' THEN longitude END
        AS bad_number,
    CASE check_name WHEN 'severity_level_accepted' THEN severity_level END AS bad_text
FROM findings
WHERE check_name IS NOT NULL
UNION ALL
SELECT 'magnitude_range', source, 'usgs_' || event_id, latitude, longitude, magnitude, NULL
FROM bronze_usgs
WHERE magnitude < -2 OR magnitude > 10
UNION ALL
SELECT 'hazard_id_unique', NULL, hazard_id, NULL, NULL, NULL, NULL
FROM silver_hazard_events
GROUP BY hazard_id
HAVING count(hazard_id) > 1
