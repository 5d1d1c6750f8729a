-- uses: silver_hazard_events
SELECT *
FROM silver_hazard_events
WHERE status = 'active' AND event_time >= TIMESTAMP '2024-01-24'
