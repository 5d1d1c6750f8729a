-- uses: silver_hazard_events
SELECT hazard_id, severity_level, latitude, longitude,
    EXISTS (FROM weather_observations WHERE hazard_id = silver.hazard_id) AS already_fetched
FROM silver_hazard_events AS silver
WHERE severity_level IN ('high', 'critical') AND hazard_id <> ''
