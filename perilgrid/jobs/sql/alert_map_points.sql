-- uses: gold_active_alerts
SELECT hazard_id, hazard_type, severity_level, latitude, longitude,
    severity_score * 100 AS point_radius,
    CASE severity_level WHEN 'critical' THEN 'red' WHEN 'high' THEN 'orange'
        WHEN 'medium' THEN 'yellow' WHEN 'low' THEN 'green' END AS colour
FROM gold_active_alerts
