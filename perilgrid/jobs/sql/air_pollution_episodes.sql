-- uses: fine_particle_readings
WITH marked AS (
    SELECT *, coalesce(reading_time > lag(reading_time) OVER (
        PARTITION BY location_id ORDER BY reading_time
    ) + INTERVAL 2 HOUR, true) AS opens
    FROM fine_particle_readings
    WHERE value > 150
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY location_id ORDER BY reading_time) AS stretch
    FROM marked
)
SELECT location_id, min(reading_time) AS started_at, max(reading_time) AS ended_at,
    count(*) AS readings, max(value) AS peak_value,
    first(reading_time ORDER BY value DESC, reading_time) AS peak_at,
    if(max(value) > 250, 'critical', 'high') AS severity_level
FROM numbered
GROUP BY location_id, stretch
