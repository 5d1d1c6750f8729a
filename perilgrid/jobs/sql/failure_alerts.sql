WITH nearby_checks AS (
    SELECT source, run_time, time_bucket(INTERVAL 15 MINUTE, run_time)
        + to_minutes(unnest([0, 15, 30, 45, 60])) AS checked_at
    FROM (SELECT DISTINCT * FROM poller_runs WHERE status = 'ERROR')
)
SELECT checked_at, source, count(*) AS failed_runs, min(run_time) AS first_failure_at,
    max(run_time) AS last_failure_at
FROM nearby_checks
WHERE run_time > checked_at - INTERVAL 1 HOUR AND run_time <= checked_at
GROUP BY ALL
