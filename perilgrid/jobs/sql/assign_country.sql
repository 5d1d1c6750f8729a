-- uses: silver_hazard_events
SELECT hazard_id, source, event_date, h3_index_res5,
    coalesce(silver.country_iso3, code) AS country_iso3,
    CASE WHEN silver.country_iso3 IS NOT NULL THEN 'feed' WHEN code IS NOT NULL THEN 'grid'
        ELSE 'none' END AS country_from
FROM silver_hazard_events AS silver
LEFT JOIN (SELECT h3_index_res5, min(country_iso3) AS code FROM cell_countries GROUP BY ALL)
    USING (h3_index_res5)
