-- uses: parsed_responses
SELECT response_id, hazard_id, source, latitude, longitude,
    try_cast(doc ->> '$.current.temperature_2m' AS DOUBLE) AS temperature_2m,
    try_cast(doc ->> '$.current.relative_humidity_2m' AS DOUBLE) AS relative_humidity,
    try_cast(doc ->> '$.current.wind_speed_10m' AS DOUBLE) AS wind_speed_10m,
    try_cast(doc ->> '$.current.wind_direction_10m' AS DOUBLE) AS wind_direction_10m,
    try_cast(doc ->> '$.current.precipitation' AS DOUBLE) AS precipitation,
    try_cast(doc ->> '$.current.weather_code' AS INTEGER) AS weather_code,
    fetched_at, fetched_at AS _ingested_at
FROM parsed_responses
WHERE source = 'openmeteo' AND hazard_id <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND len(json_keys(doc)) > 0
