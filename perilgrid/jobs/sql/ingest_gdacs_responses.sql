-- uses: parsed_responses
WITH records AS (
    SELECT *, unnest(doc -> '$.features[*]') AS item,
        generate_subscripts(doc -> '$.features[*]', 1)::INTEGER AS record_no
    FROM parsed_responses
    WHERE source = 'gdacs'
),
texts AS (
    SELECT *,
        coalesce(nullif(item ->> '$.properties.fromdate', ''), item ->> '$.properties.todate') AS t,
        coalesce(nullif(item ->> '$.properties.population', ''), '0') AS people
    FROM records
)
SELECT response_id, record_no, item ->> '$.properties.eventid' AS event_id, source,
    item ->> '$.properties.eventtype' AS event_type,
    item ->> '$.properties.alertlevel' AS alert_level,
    item ->> '$.properties.eventname' AS event_name,
    CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(t AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END AS event_time,
    try_cast(item ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
    try_cast(item ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
    item ->> '$.properties.iso3' AS country,
    try_cast(trunc(try_cast(people AS DOUBLE)) AS BIGINT) AS affected_population,
    item::VARCHAR AS raw_json, fetched_at AS _ingested_at
FROM texts
