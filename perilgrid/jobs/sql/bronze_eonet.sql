SELECT event_id, 'eonet' AS source, title, category, status, latitude, longitude,
    event_date AS event_timestamp, raw_json, _ingested_at, event_date::DATE AS event_date
FROM eonet_events
WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
