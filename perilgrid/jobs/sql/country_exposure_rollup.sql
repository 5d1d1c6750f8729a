-- uses: gold_event_exposure
WITH placed AS (
    SELECT *, coalesce(country_iso3, code) AS given, date_trunc('month', event_date)::DATE AS month,
        coalesce(
            MAP {'IN': 'IND', 'PK': 'PAK', 'BD': 'BGD', 'NP': 'NPL', 'LK': 'LKA', 'CN': 'CHN'}
        [given], given) AS country
    FROM gold_event_exposure
    LEFT JOIN (SELECT h3_index_res5, min(country_iso3) AS code FROM cell_countries GROUP BY ALL)
        USING (h3_index_res5)
)
SELECT CASE grouping(country, hazard_type, month) WHEN 0 THEN 'month' WHEN 1 THEN 'type'
        WHEN 3 THEN 'country' ELSE 'total' END AS grain,
    country, hazard_type, month, count(*) AS event_count,
    count(*) FILTER (severity_level = 'critical') AS critical_count,
    coalesce(sum(estimated_population_exposed), 0) AS population_exposed
FROM placed
GROUP BY ROLLUP (country, hazard_type, month)
