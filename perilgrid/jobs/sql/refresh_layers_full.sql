-- uses: gold_daily_summary gold_active_alerts
SELECT table_name, day, count(*) AS row_count, sum(figure) AS total
FROM (
    SELECT 'bronze_usgs', event_date, NULL FROM bronze_usgs
    UNION ALL
    SELECT 'bronze_gdacs', event_date, NULL FROM bronze_gdacs
    UNION ALL
    SELECT 'bronze_firms', acq_date, NULL FROM bronze_firms
    UNION ALL
    SELECT 'bronze_openaq', reading_date, NULL FROM bronze_openaq
    UNION ALL
    SELECT 'bronze_eonet', event_date, NULL FROM bronze_eonet
    UNION ALL
    SELECT 'bronze_population', NULL, population FROM bronze_population
    UNION ALL
    SELECT 'silver_hazard_events', event_date, severity_score FROM silver_hazard_events
    UNION ALL
    SELECT 'gold_event_exposure', event_date, estimated_population_exposed FROM gold_event_exposure
    UNION ALL
    SELECT 'gold_daily_summary', event_date, total_population_exposed FROM gold_daily_summary
    UNION ALL
    SELECT 'gold_active_alerts', event_date, severity_score FROM gold_active_alerts
) AS stored(table_name, day, figure)
GROUP BY ALL
