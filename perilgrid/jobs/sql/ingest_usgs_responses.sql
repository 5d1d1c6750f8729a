-- uses: parsed_responses
WITH records AS (
    SELECT *, unnest(doc -> '$.features[*]') AS item,
        generate_subscripts(doc -> '$.features[*]', 1)::INTEGER AS record_no
    FROM parsed_responses
    WHERE source = 'usgs'
)
SELECT response_id, record_no, item ->> '$.id' AS event_id, source,
    try_cast(item ->> '$.properties.mag' AS DOUBLE) AS magnitude,
    item ->> '$.properties.place' AS place,
    epoch_ms(nullif(try_cast(item ->> '$.properties.time' AS BIGINT), 0)) AS event_time,
    epoch_ms(nullif(try_cast(item ->> '$.properties.updated' AS BIGINT), 0)) AS updated_at,
    try_cast(item ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
    try_cast(item ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
    try_cast(item ->> '$.geometry.coordinates[2]' AS DOUBLE) AS depth_km,
    item ->> '$.properties.alert' AS alert, item ->> '$.properties.status' AS status,
    item::VARCHAR AS raw_json, fetched_at AS _ingested_at
FROM records
