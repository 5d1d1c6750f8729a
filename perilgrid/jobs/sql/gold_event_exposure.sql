-- uses: silver_hazard_events disk_cells bronze_population
WITH exposed AS (
    SELECT hazard_id, sum(population) AS people
    FROM disk_cells
    JOIN bronze_population USING (h3_index_res7)
    GROUP BY hazard_id
)
SELECT silver.*, coalesce(people, 0) AS estimated_population_exposed,
    TIMESTAMP '2024-01-31' AS _gold_updated_at
FROM silver_hazard_events AS silver
LEFT JOIN exposed USING (hazard_id)
WHERE severity_level IN ('high', 'critical')
