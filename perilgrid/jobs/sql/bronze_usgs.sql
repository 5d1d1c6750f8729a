SELECT event_id, 'usgs' AS source, nullif(magnitude, 'NaN'::DOUBLE) AS magnitude, place,
    event_time, updated_at, latitude, longitude, nullif(depth_km, 'NaN'::DOUBLE) AS depth_km,
    alert AS alert_level, status, raw_json, _ingested_at, event_time::DATE AS event_date
FROM usgs_earthquakes
WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY updated_at DESC NULLS LAST,
        _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
