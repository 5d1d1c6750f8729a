-- uses: bronze_population
SELECT h3_index_res7, sum(population) AS pop_in_cell,
    sum(population) FILTER (year = 2020) AS pop_in_year, count(*) AS row_count
FROM bronze_population
GROUP BY h3_index_res7
