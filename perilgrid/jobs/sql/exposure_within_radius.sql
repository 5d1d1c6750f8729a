-- uses: silver_hazard_events cell_centres
WITH severe AS (SELECT * FROM silver_hazard_events WHERE severity_level IN ('high', 'critical')),
inside AS (
    SELECT e.latitude, e.longitude, affected_radius_km, count(*) AS cells, sum(pop_in_cell) AS people
    FROM (SELECT DISTINCT latitude, longitude, affected_radius_km FROM severe) AS e
    JOIN cell_centres AS c ON c.latitude
        BETWEEN e.latitude - affected_radius_km / 110 AND e.latitude + affected_radius_km / 110
    WHERE 2 * 6371.0072 * asin(sqrt(least(1,
        pow(sin(radians(c.latitude - e.latitude) / 2), 2)
        + cos(radians(e.latitude)) * cos(radians(c.latitude))
        * pow(sin(radians(c.longitude - e.longitude) / 2), 2)))) <= affected_radius_km
    GROUP BY ALL
)
SELECT hazard_id, hazard_type, event_date, affected_radius_km, coalesce(cells, 0) AS cells_inside,
    coalesce(people, 0) AS population_within
FROM severe
LEFT JOIN inside USING (latitude, longitude, affected_radius_km)
