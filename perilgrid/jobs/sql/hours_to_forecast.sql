-- The station hours that get a forecast, with all that is known of them for certain.
-- uses: fine_particle_readings
WITH hours AS (
    SELECT location_id, date_trunc('hour', reading_time) AS hour_start, avg(value) AS actual
    FROM fine_particle_readings
    GROUP BY ALL
)
SELECT later.*, earlier.actual AS previous_value
FROM hours AS later
JOIN hours AS earlier ON earlier.location_id = later.location_id
    AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
WHERE later.hour_start >= TIMESTAMP '2024-01-21'
