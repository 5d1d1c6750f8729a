WITH marked AS (
    SELECT *, coalesce(reading_time > lag(reading_time) OVER (
        PARTITION BY location_id ORDER BY reading_time
    ) + INTERVAL 1 HOUR, true) AS opens
    FROM (SELECT DISTINCT location_id, reading_time FROM openaq_readings)
    WHERE location_id IS NOT NULL AND reading_time IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY location_id ORDER BY reading_time) AS stretch
    FROM marked
)
SELECT location_id, min(reading_time) AS started_at, max(reading_time) AS ended_at,
    count(*) AS report_times
FROM numbered
GROUP BY location_id, stretch
