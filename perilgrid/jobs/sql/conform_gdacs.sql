-- uses: bronze_gdacs
SELECT 'gdacs_' || event_id AS hazard_id, source,
    CASE event_type WHEN 'EQ' THEN 'earthquake' WHEN 'TC' THEN 'tropical_cyclone'
        WHEN 'FL' THEN 'flood' WHEN 'VO' THEN 'volcano' WHEN 'DR' THEN 'drought'
        ELSE 'unknown' END AS hazard_type,
    lower(alert_level) AS severity_level,
    CASE alert_level WHEN 'Red' THEN 90 WHEN 'Orange' THEN 60 WHEN 'Green' THEN 20
        ELSE 5 END::DOUBLE AS severity_score,
    event_time, event_date, latitude, longitude, country AS country_iso3, event_name AS place_name,
    NULL::DOUBLE AS affected_radius_km, alert_level, 'active' AS status,
    _ingested_at AS _source_updated_at, affected_population AS extra_affected_population
FROM bronze_gdacs
