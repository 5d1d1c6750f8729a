-- uses: silver_hazard_events
SELECT hazard_id, source, hazard_type, severity_level, severity_score, event_time, event_date,
    latitude, longitude, h3_index_res7, h3_index_res5, status, _source_updated_at
FROM silver_hazard_events
