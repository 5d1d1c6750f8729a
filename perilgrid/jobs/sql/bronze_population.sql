SELECT h3_index_res7, nullif(population, 'NaN'::DOUBLE) AS population, year
FROM population_cells
