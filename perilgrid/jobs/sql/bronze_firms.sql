SELECT event_id, 'firms' AS source, latitude, longitude,
    nullif(brightness, 'NaN'::DOUBLE) AS brightness, nullif(frp, 'NaN'::DOUBLE) AS frp,
    confidence, acq_date, acq_time, satellite, daynight, raw_json, _ingested_at
FROM firms_fires
WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
