-- uses: gold_event_exposure gold_daily_summary
SELECT destination, mart, event_date, count(*) AS row_count, sum(people) AS population_exposed
FROM (
    SELECT 'gold_event_exposure', event_date, estimated_population_exposed FROM gold_event_exposure
    UNION ALL
    SELECT 'gold_daily_summary', event_date, total_population_exposed FROM gold_daily_summary
) AS exported(mart, event_date, people),
    (VALUES ('published'), ('mirror')) AS destinations(destination)
GROUP BY ALL
