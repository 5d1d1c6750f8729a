-- uses: bronze_firms
SELECT 'firms_' || event_id AS hazard_id, source, 'wildfire' AS hazard_type,
    CASE WHEN confidence = 'high' AND frp > 100 THEN 'critical' WHEN confidence = 'high' THEN 'high'
        WHEN confidence = 'nominal' THEN 'medium' ELSE 'low' END AS severity_level,
    if(frp > 100, 100, frp) AS severity_score,
    CASE WHEN regexp_full_match(acq_time, '[0-9]{0,4}')
        AND regexp_full_match(lpad(acq_time, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]')
        THEN acq_date + try_strptime(lpad(acq_time, 4, '0'), '%H%M')::TIME END AS event_time,
    acq_date AS event_date, latitude, longitude, NULL::VARCHAR AS country_iso3,
    NULL::VARCHAR AS place_name, 1e0 AS affected_radius_km, confidence AS alert_level,
    'active' AS status, _ingested_at AS _source_updated_at,
    brightness AS extra_brightness, frp AS extra_frp, satellite AS extra_satellite
FROM bronze_firms
