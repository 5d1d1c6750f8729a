-- uses: gold_event_exposure disk_cells population_by_cell
WITH severe AS (
    SELECT * FROM gold_event_exposure WHERE hazard_id IS NOT NULL AND event_date IS NOT NULL
),
covered AS (
    SELECT event_date, hazard_type, count(*) AS cells, sum(pop_in_cell) AS people
    FROM (
        SELECT DISTINCT event_date, hazard_type, disk_cells.h3_index_res7
        FROM severe
        JOIN disk_cells USING (hazard_id)
    )
    LEFT JOIN population_by_cell USING (h3_index_res7)
    GROUP BY ALL
)
SELECT event_date, hazard_type, count(*) AS event_count,
    sum(estimated_population_exposed) AS summed_exposure,
    coalesce(any_value(cells), 0) AS covered_cells, coalesce(any_value(people), 0) AS people_exposed
FROM severe
LEFT JOIN covered USING (event_date, hazard_type)
GROUP BY event_date, hazard_type
