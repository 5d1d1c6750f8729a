-- uses: split_error_responses
WITH tables AS (
    SELECT response_id, fetched_at, [
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ]
        FOR line IN regexp_extract_all(payload, '(?:"[^"]*"|[^\r\n])+')
    ] AS lines
    FROM feed_responses
    WHERE source = 'firms'
        AND response_id IN (SELECT response_id FROM split_error_responses WHERE verdict = 'accepted')
),
data_lines AS (
    SELECT response_id, fetched_at, lines[1] AS names, unnest(lines[2:]) AS fields,
        generate_subscripts(lines[2:], 1)::INTEGER AS record_no
    FROM tables
),
records AS (
    SELECT *, map(names, list_resize(fields, len(names))) AS item,
        try_cast(coalesce(nullif(item['latitude'], ''), '0') AS DOUBLE) AS north,
        try_cast(coalesce(nullif(item['longitude'], ''), '0') AS DOUBLE) AS east,
        try_cast(coalesce(nullif(item['bright_ti4'], ''), '0') AS DOUBLE) AS heat,
        try_cast(coalesce(nullif(item['frp'], ''), '0') AS DOUBLE) AS megawatts
    FROM data_lines
)
SELECT response_id, record_no,
    CASE WHEN isfinite(north) AND isfinite(east)
        THEN concat(item['acq_date'], '_', item['acq_time'], '_', north, '_', east) END AS event_id,
    'firms' AS source,
    CASE WHEN isfinite(north) THEN north END AS latitude,
    CASE WHEN isfinite(east) THEN east END AS longitude,
    CASE WHEN isfinite(heat) THEN heat END AS brightness,
    CASE WHEN isfinite(megawatts) THEN megawatts END AS frp,
    coalesce(item['confidence'], '') AS confidence,
    CASE WHEN regexp_full_match(item['acq_date'], '\d{4}-\d\d-\d\d')
        THEN try_cast(item['acq_date'] AS DATE) END AS acq_date,
    coalesce(item['acq_time'], '') AS acq_time, coalesce(item['satellite'], '') AS satellite,
    coalesce(item['daynight'], '') AS daynight,
    to_json(item)::VARCHAR AS raw_json, fetched_at AS _ingested_at
FROM records
