-- The earthquakes whose magnitude gets corrected, with their first and their reviewed magnitude.
WITH reports AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated_at, _ingested_at, raw_file_name, raw_row_number, _loaded_at
    ) AS turn
    FROM usgs_earthquakes
    WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND event_time IS NOT NULL AND updated_at IS NOT NULL AND magnitude BETWEEN -2 AND 10
)
SELECT event_id, arg_min(magnitude, turn) FILTER (status = 'automatic') AS first_magnitude,
    arg_max(magnitude, turn) FILTER (status = 'reviewed') AS reviewed_magnitude
FROM reports
GROUP BY event_id
HAVING arg_min(event_time, turn) FILTER (status = 'automatic') >= TIMESTAMP '2024-01-21'
