-- uses: bronze_usgs
WITH RECURSIVE quakes AS (
    SELECT * FROM bronze_usgs WHERE event_time IS NOT NULL AND magnitude BETWEEN -2 AND 10
),
parents AS MATERIALIZED (
    SELECT c.event_id, first(p.event_id ORDER BY p.event_time DESC, p.event_id) AS parent_id
    FROM quakes AS c
    JOIN quakes AS p ON p.event_time < c.event_time AND p.event_time >= c.event_time - INTERVAL 7 DAY
    WHERE p.magnitude > c.magnitude AND 2 * 6371.0072 * asin(sqrt(least(1,
        pow(sin(radians(p.latitude - c.latitude) / 2), 2)
        + cos(radians(c.latitude)) * cos(radians(p.latitude))
        * pow(sin(radians(p.longitude - c.longitude) / 2), 2)))) <= 50
    GROUP BY c.event_id
),
descent AS (
    SELECT event_id, NULL::VARCHAR AS parent_id, event_id AS main_shock_id, 0 AS generation
    FROM quakes
    ANTI JOIN parents USING (event_id)
    UNION ALL
    SELECT parents.event_id, parents.parent_id, main_shock_id, generation + 1
    FROM descent
    JOIN parents ON parents.parent_id = descent.event_id
)
SELECT *, count(*) OVER (PARTITION BY main_shock_id) AS sequence_size
FROM descent
