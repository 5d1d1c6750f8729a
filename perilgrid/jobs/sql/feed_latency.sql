-- uses: landed_records
WITH first_loads AS (
    SELECT source, _ingested_at::DATE AS poll_date, raw_file_name,
        (epoch_us(_loaded_at) - epoch_us(_ingested_at)) / 1e6 AS delay
    FROM landed_records
    QUALIFY row_number() OVER (
        PARTITION BY source, raw_file_name, raw_row_number ORDER BY _loaded_at
    ) = 1
)
SELECT source, poll_date, count(*) AS row_count, count(DISTINCT raw_file_name) AS file_count,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay, count(*) FILTER (delay > 21600) AS late_rows
FROM first_loads
GROUP BY source, poll_date
