-- uses: gold_daily_summary
SELECT event_date, hazard_type, sum(event_count)::BIGINT AS event_count
FROM gold_daily_summary
WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
GROUP BY event_date, hazard_type
