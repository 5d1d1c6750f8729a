-- uses: relabelled_events
SELECT hazard_id, source, new_type AS hazard_type, new_level AS severity_level,
    new_country AS country_iso3,
    (new_type IS DISTINCT FROM e.hazard_type) OR (new_level IS DISTINCT FROM e.severity_level)
        OR (new_country IS DISTINCT FROM e.country_iso3) AS changed
FROM relabelled_events AS e
