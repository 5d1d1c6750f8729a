-- uses: landed_records
SELECT source, raw_file_name, raw_row_number, record_id, latitude, longitude,
    concat_ws(',',
        CASE WHEN record_id IS NULL THEN 'null_id' END,
        CASE WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'null_position' END,
        CASE WHEN abs(latitude) > 90 AND NOT isnan(latitude) THEN 'latitude_range' END,
        CASE WHEN abs(longitude) > 180 AND NOT isnan(longitude) THEN 'longitude_range' END
    ) AS reasons
FROM landed_records
WHERE reasons <> ''
