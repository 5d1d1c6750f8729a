-- uses: disk_cells population_by_cell
SELECT hazard_id, h3_index_res7, k, ring, pop_in_cell AS population
FROM disk_cells
LEFT JOIN population_by_cell USING (h3_index_res7)
WHERE starts_with(hazard_id, 'usgs_')
