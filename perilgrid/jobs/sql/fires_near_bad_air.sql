-- uses: fine_particle_readings conform_firms
WITH readings AS (
    SELECT * FROM fine_particle_readings WHERE value > 150 AND (latitude <> 0 OR longitude <> 0)
),
pairs AS (
    SELECT location_id, reading_time, extra_frp,
        2 * 6371.0072 * asin(sqrt(least(1,
            pow(sin(radians(f.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(f.latitude))
            * pow(sin(radians(f.longitude - a.longitude) / 2), 2)))) AS km
    FROM readings AS a
    JOIN conform_firms AS f
        ON f.event_time > reading_time - INTERVAL 24 HOUR AND f.event_time <= reading_time
    WHERE (f.latitude <> 0 OR f.longitude <> 0) AND km <= 50
)
SELECT location_id, reading_time, value, count(km) AS fire_count,
    coalesce(sum(extra_frp), 0) AS total_frp, min(km) AS nearest_fire_km
FROM readings
LEFT JOIN pairs USING (location_id, reading_time)
GROUP BY location_id, reading_time, value
