-- uses: bronze_gdacs bronze_usgs
WITH alerts AS (SELECT * FROM bronze_gdacs WHERE event_type = 'EQ'),
candidates AS (
    SELECT a.event_id, q.event_id AS quake_id, q.magnitude,
        abs(epoch_us(q.event_time) - epoch_us(a.event_time)) / 1e6 AS seconds_apart,
        2 * 6371.0072 * asin(sqrt(least(1,
            pow(sin(radians(q.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(q.latitude))
            * pow(sin(radians(q.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM alerts AS a
    JOIN bronze_usgs AS q ON q.event_time
        BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
    WHERE distance_km <= 100
)
SELECT event_id AS alert_id, count(quake_id) OVER (PARTITION BY event_id) AS candidate_count,
    quake_id, magnitude, seconds_apart, distance_km
FROM alerts
LEFT JOIN candidates USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seconds_apart, quake_id) = 1
