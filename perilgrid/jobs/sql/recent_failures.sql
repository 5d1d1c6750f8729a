SELECT DISTINCT *
FROM poller_runs
WHERE status = 'ERROR' AND run_time > TIMESTAMP '2024-01-24' AND run_time <= TIMESTAMP '2024-01-31'
