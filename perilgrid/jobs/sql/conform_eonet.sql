-- uses: bronze_eonet
SELECT 'eonet_' || event_id AS hazard_id, source, lower(category) AS hazard_type,
    'medium' AS severity_level, 50e0 AS severity_score, event_timestamp AS event_time, event_date,
    latitude, longitude, NULL::VARCHAR AS country_iso3, title AS place_name,
    20e0 AS affected_radius_km, NULL::VARCHAR AS alert_level, status,
    _ingested_at AS _source_updated_at, title AS extra_title, category AS extra_category
FROM bronze_eonet
