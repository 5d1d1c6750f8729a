-- uses: landed_records
SELECT source,
    row_number() OVER (PARTITION BY source ORDER BY raw_file_name, raw_row_number, _loaded_at)
        ::INTEGER AS row_no,
    record_id, latitude, longitude, _ingested_at, raw_file_name, raw_row_number,
    count(*) OVER (PARTITION BY source) AS table_rows
FROM landed_records
QUALIFY row_no <= 10
