-- uses: landed_records
SELECT source || '_' || array_to_string(record_key, '_') AS hazard_id, source,
    count(*) AS row_count, count(DISTINCT raw_file_name) AS file_count,
    min(_ingested_at) AS first_polled_at, max(_ingested_at) AS last_polled_at
FROM landed_records
WHERE list_count(record_key) = len(record_key)
GROUP BY ALL
HAVING count(*) > 1
