-- uses: conform_usgs conform_gdacs conform_firms conform_openaq conform_eonet index_cells
WITH conformed AS (
    SELECT *, json_object('depth_km', extra_depth_km, 'magnitude', extra_magnitude)
        AS details FROM conform_usgs
    UNION ALL BY NAME
    SELECT *, json_object('affected_population', extra_affected_population)
        AS details FROM conform_gdacs
    UNION ALL BY NAME
    SELECT *, json_object('brightness', extra_brightness, 'frp', extra_frp, 'satellite', extra_satellite)
        AS details FROM conform_firms
    UNION ALL BY NAME
    SELECT *, json_object('parameter', extra_parameter, 'value', extra_value, 'unit', extra_unit)
        AS details FROM conform_openaq
    UNION ALL BY NAME
    SELECT *, json_object('title', extra_title, 'category', extra_category)
        AS details FROM conform_eonet
)
SELECT hazard_id, source, hazard_type, severity_level, severity_score, event_time, event_date,
    latitude, longitude, h3_index_res7, h3_index_res5, country_iso3, place_name,
    affected_radius_km, alert_level, status, json_merge_patch('{}', details)::VARCHAR AS extra,
    _source_updated_at, TIMESTAMP '2024-01-31' AS _dbt_updated_at
FROM conformed
JOIN index_cells USING (latitude, longitude)
