-- uses: gold_event_exposure
SELECT event_date, hazard_type, count(*) AS event_count, max(severity_score) AS max_severity,
    sum(estimated_population_exposed) AS population_exposed
FROM gold_event_exposure
WHERE source IN ('usgs', 'firms', 'openaq')
GROUP BY ALL
