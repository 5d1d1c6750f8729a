-- uses: gold_event_exposure
SELECT event_date, hazard_type, severity_level, country_iso3, count(*) AS event_count,
    max(severity_score) AS max_severity, avg(severity_score) AS avg_severity,
    sum(estimated_population_exposed) AS total_population_exposed,
    coalesce(string_agg(hazard_id, ',' ORDER BY hazard_id), '') AS hazard_ids
FROM gold_event_exposure
GROUP BY ALL
