-- uses: index_cells
WITH detections AS (
    SELECT DISTINCT event_id, h3_index_res5,
        CASE WHEN regexp_full_match(acq_time, '[0-9]{0,4}')
        AND regexp_full_match(lpad(acq_time, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]')
        THEN acq_date + try_strptime(lpad(acq_time, 4, '0'), '%H%M')::TIME END AS event_time
    FROM firms_fires
    JOIN index_cells USING (latitude, longitude)
    WHERE event_id IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM detections
    WHERE event_time IS NOT NULL
)
SELECT h3_index_res5, window_start, count(*) AS detections, max(event_time) AS last_seen_at
FROM windowed
GROUP BY ALL
