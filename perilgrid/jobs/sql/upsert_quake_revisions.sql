WITH sides AS (
    SELECT event_id, _loaded_at >= TIMESTAMP '2024-01-21' AS is_update,
        {'magnitude': nullif(magnitude, 'NaN'::DOUBLE), 'status': status,
            'updated_at': updated_at, 'event_date': event_time::DATE} AS quake
    FROM usgs_earthquakes
    WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY event_id, is_update
        ORDER BY updated_at DESC NULLS LAST,
            _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
    ) = 1
),
paired AS (
    SELECT event_id, any_value(quake) FILTER (NOT is_update) AS held,
        any_value(quake) FILTER (is_update) AS offered
    FROM sides
    GROUP BY event_id
),
decided AS (
    SELECT *, CASE WHEN held IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'untouched'
            WHEN coalesce(offered.updated_at, '-infinity') < held.updated_at THEN 'stale'
            ELSE 'updated' END AS action,
        if(action IN ('inserted', 'updated'), offered, held) AS kept
    FROM paired
)
SELECT event_id, action, kept.*, held.event_date AS previous_event_date
FROM decided
