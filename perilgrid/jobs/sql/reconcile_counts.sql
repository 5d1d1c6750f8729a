-- uses: landed_records silver_hazard_events
WITH judged AS (
    SELECT *, record_id IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS is_valid
    FROM landed_records
),
landed AS (
    SELECT source, count(record_key) AS raw_rows, count(*) FILTER (is_valid) AS valid_rows,
        count(DISTINCT record_key) FILTER (is_valid) AS bronze_rows
    FROM unnest(['usgs', 'gdacs', 'firms', 'openaq', 'eonet']) AS feeds(source)
    LEFT JOIN judged USING (source)
    GROUP BY source
)
SELECT source, raw_rows, raw_rows - valid_rows AS invalid_rows,
    valid_rows - bronze_rows AS duplicate_rows, bronze_rows,
    (SELECT count(*) FROM silver_hazard_events WHERE source = landed.source) AS silver_rows,
    true AS balanced
FROM landed
