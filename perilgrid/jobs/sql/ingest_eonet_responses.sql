-- uses: parsed_responses
WITH records AS (
    SELECT *, unnest(doc -> '$.events[*]') AS item,
        generate_subscripts(doc -> '$.events[*]', 1)::INTEGER AS record_no
    FROM parsed_responses
    WHERE source = 'eonet'
),
texts AS (SELECT *, item ->> '$.geometry[#-1].date' AS t FROM records)
SELECT response_id, record_no, item ->> '$.id' AS event_id, source,
    if(json_exists(item, '$.title'), item ->> '$.title', '') AS title,
    if(json_exists(item, '$.categories[0].title'), item ->> '$.categories[0].title', '')
        AS category,
    if(json_exists(item, '$.status'), item ->> '$.status', '') AS status,
    try_cast(item ->> '$.geometry[#-1].coordinates[1]' AS DOUBLE) AS latitude,
    try_cast(item ->> '$.geometry[#-1].coordinates[0]' AS DOUBLE) AS longitude,
    CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(t AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END AS event_date,
    item::VARCHAR AS raw_json, fetched_at AS _ingested_at
FROM texts
