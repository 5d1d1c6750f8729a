-- The shape of each air station's daily cycle, by which stations are clustered.
-- uses: fine_particle_readings
WITH quarters AS (
    SELECT location_id,
        avg(value) FILTER (hour(reading_time) // 6 = 0) AS night,
        avg(value) FILTER (hour(reading_time) // 6 = 1) AS morning,
        avg(value) FILTER (hour(reading_time) // 6 = 2) AS afternoon,
        avg(value) FILTER (hour(reading_time) // 6 = 3) AS evening,
        (night + morning + afternoon + evening) / 4 AS average
    FROM fine_particle_readings
    GROUP BY location_id
)
SELECT location_id, night / average AS profile_00, morning / average AS profile_06,
    afternoon / average AS profile_12, evening / average AS profile_18
FROM quarters
WHERE average > 0
