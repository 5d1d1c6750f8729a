-- The rows of all five landed tables, in the columns that they share, with their bronze key.
SELECT source, event_id AS record_id, latitude, longitude,
    _ingested_at, raw_file_name, raw_row_number, _loaded_at,
    [event_id] AS record_key,
    updated_at AS revised_at
FROM usgs_earthquakes
UNION ALL
SELECT source, event_id AS record_id, latitude, longitude,
    _ingested_at, raw_file_name, raw_row_number, _loaded_at,
    [event_id] AS record_key,
    NULL AS revised_at
FROM gdacs_alerts
UNION ALL
SELECT source, event_id AS record_id, latitude, longitude,
    _ingested_at, raw_file_name, raw_row_number, _loaded_at,
    [event_id] AS record_key,
    NULL AS revised_at
FROM firms_fires
UNION ALL
SELECT source, location_id::VARCHAR AS record_id, latitude, longitude,
    _ingested_at, raw_file_name, raw_row_number, _loaded_at,
    [location_id::VARCHAR, parameter, strftime(reading_time, '%Y%m%d%H%M%S')] AS record_key,
    NULL AS revised_at
FROM openaq_readings
UNION ALL
SELECT source, event_id AS record_id, latitude, longitude,
    _ingested_at, raw_file_name, raw_row_number, _loaded_at,
    [event_id] AS record_key,
    NULL AS revised_at
FROM eonet_events
