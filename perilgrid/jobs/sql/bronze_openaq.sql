SELECT location_id, 'openaq' AS source, city, country, parameter,
    nullif(value, 'NaN'::DOUBLE) AS value, unit, reading_time, latitude, longitude, raw_json,
    _ingested_at, reading_time::DATE AS reading_date
FROM openaq_readings
WHERE location_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter, reading_time
    ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
