-- uses: relabelled_events
SELECT h3_index_res5, date_trunc('week', event_date)::DATE AS week_start,
    count(DISTINCT new_type) AS type_count,
    string_agg(DISTINCT new_type, ',' ORDER BY new_type) AS hazard_types,
    count(*) AS event_count, max(severity_score) AS max_severity
FROM relabelled_events
WHERE event_date IS NOT NULL AND new_level IN ('medium', 'high', 'critical')
    AND new_type NOT IN ('', 'unknown')
GROUP BY ALL
HAVING type_count >= 2
