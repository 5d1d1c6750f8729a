WITH timed AS (
    SELECT *, event_id AS record_id, updated_at AS record_time, INTERVAL 6 MINUTE AS span
    FROM usgs_earthquakes
    UNION ALL BY NAME
    SELECT *, event_id AS record_id, event_time AS record_time, INTERVAL 4 DAY AS span
    FROM gdacs_alerts
    UNION ALL BY NAME
    SELECT *, location_id::VARCHAR AS record_id, reading_time AS record_time,
        INTERVAL 2 HOUR AS span
    FROM openaq_readings
    UNION ALL BY NAME
    SELECT *, event_id AS record_id, INTERVAL 1 DAY AS span,
        CASE WHEN regexp_full_match(acq_time, '[0-9]{0,4}')
        AND regexp_full_match(lpad(acq_time, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]')
        THEN acq_date + try_strptime(lpad(acq_time, 4, '0'), '%H%M')::TIME END AS record_time
    FROM firms_fires
)
SELECT source, record_id, record_time, _ingested_at, raw_file_name, raw_row_number
FROM timed
WHERE record_time >= _ingested_at - span
