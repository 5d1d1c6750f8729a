WITH runs AS (
    SELECT *, lead(run_time) OVER by_feed AS next_time,
        row_number() OVER by_feed AS place,
        row_number() OVER (PARTITION BY source, status ORDER BY run_time, run_id) AS among_alike
    FROM (SELECT DISTINCT * FROM poller_runs)
    WHERE run_time IS NOT NULL AND status IN ('OK', 'ERROR')
    WINDOW by_feed AS (PARTITION BY source ORDER BY run_time, run_id)
)
SELECT source, first(run_id ORDER BY place) AS first_run_id, min(run_time) AS started_at,
    max(run_time) AS last_failure_at, count(*) AS failed_runs,
    last(next_time ORDER BY place) AS recovered_at
FROM runs
WHERE status = 'ERROR'
GROUP BY source, place - among_alike
