WITH fixes AS (
    SELECT source || '_' || event_id AS hazard_id, seen_at, latitude, longitude
    FROM (
        SELECT *, _ingested_at AS seen_at FROM gdacs_alerts WHERE event_type = 'TC'
        UNION ALL BY NAME
        SELECT *, event_date AS seen_at FROM eonet_events WHERE category = 'Severe Storms'
    )
    WHERE lower(trim(event_id)) NOT IN ('', 'none') AND seen_at IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY source, event_id, seen_at
        ORDER BY _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
    ) = 1
),
legs AS (
    SELECT *, lag(latitude) OVER track AS north, lag(longitude) OVER track AS east,
        2 * 6371.0072 * asin(sqrt(
            pow(sin(radians(latitude - north) / 2), 2) + cos(radians(latitude)) * cos(radians(north))
            * pow(sin(radians(longitude - east) / 2), 2))) AS km
    FROM fixes
    WINDOW track AS (PARTITION BY hazard_id ORDER BY seen_at)
)
SELECT hazard_id, count(*) AS fixes, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
    last(latitude ORDER BY seen_at) AS latitude, last(longitude ORDER BY seen_at) AS longitude,
    coalesce(sum(km), 0) AS track_km,
    sum(km) * 3600e6 / (epoch_us(last_seen_at) - epoch_us(first_seen_at)) AS mean_speed_kmh
FROM legs
GROUP BY hazard_id
