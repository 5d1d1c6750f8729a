-- uses: gold_event_exposure
SELECT count(*) AS event_count, coalesce(sum(estimated_population_exposed), 0) AS population_exposed
FROM gold_event_exposure
WHERE event_time >= TIMESTAMP '2024-01-24' AND event_time < TIMESTAMP '2024-01-31'
