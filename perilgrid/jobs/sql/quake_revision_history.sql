WITH revisions AS (
    SELECT event_id, updated_at, nullif(magnitude, 'NaN'::DOUBLE) AS magnitude, status
    FROM usgs_earthquakes
    WHERE event_id IS NOT NULL AND updated_at IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY event_id, updated_at
        ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
    ) = 1
)
SELECT event_id, (row_number() OVER by_age)::INTEGER AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER by_age AS valid_to, valid_to IS NULL AS is_current, magnitude, status,
    magnitude - lag(magnitude) OVER by_age AS magnitude_change
FROM revisions
WINDOW by_age AS (PARTITION BY event_id ORDER BY updated_at)
