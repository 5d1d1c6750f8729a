-- uses: landed_records
WITH stored AS (
    SELECT source, _ingested_at
    FROM landed_records
    WHERE _loaded_at < TIMESTAMP '2024-01-21' AND record_id IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY source, record_key ORDER BY revised_at DESC NULLS LAST, _ingested_at DESC
    ) = 1
)
SELECT source, raw_file_name, raw_row_number, record_id, _ingested_at, mark,
    CASE WHEN mark IS NULL OR _ingested_at > mark THEN 'mark'
        WHEN _ingested_at > mark - INTERVAL 6 HOUR THEN 'lookback' ELSE 'none' END AS admitted_by
FROM landed_records
LEFT JOIN (SELECT source, max(_ingested_at) AS mark FROM stored GROUP BY source) USING (source)
WHERE _loaded_at >= TIMESTAMP '2024-01-21'
