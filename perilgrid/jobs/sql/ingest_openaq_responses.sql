-- uses: parsed_responses
WITH records AS (
    SELECT *, unnest(doc -> '$.results[*]') AS item,
        generate_subscripts(doc -> '$.results[*]', 1)::INTEGER AS record_no
    FROM parsed_responses
    WHERE source = 'openaq'
),
texts AS (
    SELECT *, coalesce(nullif(item ->> '$.date.utc', ''), item ->> '$.date.local') AS t,
        try_cast(coalesce(nullif(item ->> '$.value', ''), '0') AS DOUBLE) AS amount,
        try_cast(coalesce(nullif(item ->> '$.coordinates.latitude', ''), '0') AS DOUBLE) AS north,
        try_cast(coalesce(nullif(item ->> '$.coordinates.longitude', ''), '0') AS DOUBLE) AS east
    FROM records
)
SELECT response_id, record_no, try_cast(item ->> '$.location_id' AS BIGINT) AS location_id, source,
    if(json_exists(item, '$.city'), item ->> '$.city', '') AS city, country,
    if(json_exists(item, '$.parameter'), item ->> '$.parameter', '') AS parameter,
    CASE WHEN isfinite(amount) THEN amount END AS value,
    if(json_exists(item, '$.unit'), item ->> '$.unit', '') AS unit,
    CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(t AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END AS reading_time,
    CASE WHEN isfinite(north) THEN north END AS latitude,
    CASE WHEN isfinite(east) THEN east END AS longitude,
    item::VARCHAR AS raw_json, fetched_at AS _ingested_at
FROM texts
