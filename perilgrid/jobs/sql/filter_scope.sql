SELECT source, event_id AS record_id, latitude, longitude, raw_file_name, raw_row_number
FROM firms_fires
WHERE longitude BETWEEN 68 AND 98 AND latitude BETWEEN 6 AND 37
UNION ALL
SELECT source, location_id::VARCHAR, latitude, longitude, raw_file_name, raw_row_number
FROM openaq_readings
WHERE country IN ('IN', 'PK', 'BD', 'NP', 'LK', 'CN')
UNION ALL
SELECT source, event_id, latitude, longitude, raw_file_name, raw_row_number
FROM eonet_events
WHERE status = 'open'
