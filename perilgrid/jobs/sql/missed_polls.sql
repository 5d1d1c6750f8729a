SELECT source, run_time AS last_run_at,
    lead(run_time) OVER (PARTITION BY source ORDER BY run_time) AS next_run_at,
    floor((epoch_us(coalesce(next_run_at, TIMESTAMP '2024-01-31')) - epoch_us(run_time))
        / (60e6 * minutes) + 0.5)::BIGINT - 1 AS missed_polls
FROM (VALUES ('usgs', 5), ('gdacs', 15), ('firms', 30), ('openaq', 60), ('eonet', 30))
    AS schedule(source, minutes)
LEFT JOIN (
    SELECT DISTINCT source, run_time FROM poller_runs WHERE run_time <= TIMESTAMP '2024-01-31'
) USING (source)
QUALIFY missed_polls > 0 OR last_run_at IS NULL
