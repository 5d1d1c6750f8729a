WITH polls AS (
    SELECT *, list_position(['Green', 'Orange', 'Red'], alert_level) AS height
    FROM gdacs_alerts
    WHERE event_id IS NOT NULL AND alert_level IN ('Green', 'Orange', 'Red')
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY event_id, event_type, _ingested_at
        ORDER BY raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
    ) = 1
)
SELECT event_id, event_type, _ingested_at AS changed_at, lag(alert_level) OVER by_poll AS from_level,
    alert_level AS to_level, if(height > lag(height) OVER by_poll, 'raised', 'lowered') AS direction
FROM polls
WINDOW by_poll AS (PARTITION BY event_id, event_type ORDER BY _ingested_at)
QUALIFY from_level <> to_level
