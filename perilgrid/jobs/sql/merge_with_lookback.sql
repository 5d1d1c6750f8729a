WITH valid AS (
    SELECT *, _loaded_at < TIMESTAMP '2024-01-21' AS in_first_run
    FROM openaq_readings
    WHERE location_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
marked AS (SELECT *, max(_ingested_at) FILTER (in_first_run) OVER () AS mark FROM valid)
SELECT location_id, parameter, reading_time, nullif(value, 'NaN'::DOUBLE) AS value, latitude,
    longitude, _ingested_at, reading_time::DATE AS reading_date
FROM marked
WHERE in_first_run OR mark IS NULL OR _ingested_at > mark - INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter, reading_time
    ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
