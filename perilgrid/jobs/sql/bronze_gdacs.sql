SELECT event_id, 'gdacs' AS source, event_type, alert_level, event_name, event_time, latitude,
    longitude, country, affected_population, raw_json, _ingested_at, event_time::DATE AS event_date
FROM gdacs_alerts
WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
