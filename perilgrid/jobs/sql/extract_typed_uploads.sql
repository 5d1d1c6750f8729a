-- uses: uploaded_objects
WITH texts AS (
    SELECT *, regexp_extract_all(raw_file_name, 'source=([^/]*)/', 1)[1] AS source,
        doc ->> (CASE source WHEN 'firms' THEN 'acq_date' WHEN 'openaq' THEN 'reading_time'
            WHEN 'eonet' THEN 'event_date' ELSE 'event_time' END) AS t,
        doc ->> (CASE source WHEN 'usgs' THEN 'magnitude' WHEN 'gdacs' THEN 'affected_population'
            WHEN 'firms' THEN 'frp' WHEN 'openaq' THEN 'value' END) AS amount,
        doc ->> '_ingested_at' AS p
    FROM uploaded_objects
)
SELECT raw_file_name, raw_row_number, source, doc IS NOT NULL AS is_object,
    doc ->> if(source = 'openaq', 'location_id', 'event_id') AS record_id,
    CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(t AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END AS record_time,
    try_cast(amount AS DOUBLE) AS measure,
    try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
    CASE WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(p AS TIMESTAMP)
        WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(p AS TIMESTAMPTZ))) END AS _ingested_at
FROM texts
