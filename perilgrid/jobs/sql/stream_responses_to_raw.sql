-- uses: ingest_usgs_responses ingest_gdacs_responses ingest_firms_responses
-- uses: ingest_openaq_responses ingest_eonet_responses ingest_weather_responses
SELECT source, _ingested_at::DATE AS poll_date, count(*) AS row_count,
    count(DISTINCT response_id) AS response_count, count(DISTINCT event_id) AS distinct_ids
FROM (
    SELECT source, _ingested_at, response_id, event_id FROM ingest_usgs_responses
    UNION ALL
    SELECT source, _ingested_at, response_id, event_id FROM ingest_gdacs_responses
    UNION ALL
    SELECT source, _ingested_at, response_id, event_id FROM ingest_firms_responses
    UNION ALL
    SELECT source, _ingested_at, response_id, location_id::VARCHAR FROM ingest_openaq_responses
    UNION ALL
    SELECT source, _ingested_at, response_id, event_id FROM ingest_eonet_responses
    UNION ALL
    SELECT source, _ingested_at, response_id, hazard_id FROM ingest_weather_responses
)
GROUP BY ALL
