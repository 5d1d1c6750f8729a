-- uses: bronze_usgs
SELECT 'usgs_' || event_id AS hazard_id, source, 'earthquake' AS hazard_type,
    CASE WHEN magnitude >= 7 THEN 'critical' WHEN magnitude >= 6 THEN 'high'
        WHEN magnitude >= 4.5 THEN 'medium' ELSE 'low' END AS severity_level,
    if(magnitude * 14.3e0 > 100, 100, magnitude * 14.3e0) AS severity_score,
    event_time, event_date, latitude, longitude, NULL::VARCHAR AS country_iso3, place AS place_name,
    magnitude * CASE WHEN depth_km < 70 THEN 15 WHEN depth_km < 300 THEN 8 ELSE 3 END
        AS affected_radius_km,
    alert_level, status, updated_at AS _source_updated_at,
    depth_km AS extra_depth_km, magnitude AS extra_magnitude
FROM bronze_usgs
