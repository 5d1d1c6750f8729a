-- uses: uploaded_objects
WITH texts AS (
    SELECT *, doc ->> 'event_time' AS t, doc ->> 'updated_at' AS u, doc ->> '_ingested_at' AS p
    FROM uploaded_objects
    WHERE starts_with(raw_file_name, 'source=usgs/')
),
versions AS (
    SELECT *, false AS from_upload FROM usgs_earthquakes
    UNION ALL BY NAME
    SELECT doc ->> 'event_id' AS event_id, try_cast(doc ->> 'magnitude' AS DOUBLE) AS magnitude,
    CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(t AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END AS event_time,
    CASE WHEN regexp_full_match(u, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(u AS TIMESTAMP)
        WHEN regexp_full_match(u, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(u AS TIMESTAMPTZ))) END AS updated_at,
    CASE WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(p AS TIMESTAMP)
        WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(p AS TIMESTAMPTZ))) END AS _ingested_at,
    try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
    doc ->> 'status' AS status, doc ->> 'raw_json' AS raw_json, doc ->> 'mag_type' AS mag_type,
    try_cast(doc ->> 'felt_reports' AS BIGINT) AS felt_reports,
    raw_file_name, raw_row_number, _loaded_at, true AS from_upload
    FROM texts
)
SELECT event_id, nullif(magnitude, 'NaN'::DOUBLE) AS magnitude, event_time, updated_at, latitude,
    longitude, status, raw_json, mag_type, felt_reports, from_upload
FROM versions
WHERE event_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY updated_at DESC NULLS LAST,
        _ingested_at DESC, raw_file_name DESC, raw_row_number DESC, _loaded_at DESC
) = 1
