-- uses: quality_violations
SELECT check_name,
    if(check_name = 'magnitude_range', 'bronze_usgs', 'silver_hazard_events') AS table_name,
    CASE check_name WHEN 'magnitude_range' THEN (SELECT count(*) FROM bronze_usgs)
        ELSE (SELECT count(*) FROM silver_hazard_events) END AS rows_checked,
    coalesce(failed, 0) AS failures, failed IS NULL AS passed, TIMESTAMP '2024-01-31' AS checked_at
FROM unnest([
    'magnitude_range', 'hazard_id_not_null', 'event_date_not_null', 'hazard_id_unique',
    'severity_level_accepted', 'latitude_range', 'longitude_range', 'coordinates_valid'
]) AS checks(check_name)
LEFT JOIN (SELECT check_name, count(*) AS failed FROM quality_violations GROUP BY ALL)
    USING (check_name)
