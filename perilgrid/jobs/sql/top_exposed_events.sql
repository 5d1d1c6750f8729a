-- uses: gold_event_exposure
SELECT row_number() OVER (ORDER BY estimated_population_exposed DESC, hazard_id NULLS LAST)::INTEGER
        AS rank,
    hazard_id, event_date, hazard_type, place_name, severity_score, estimated_population_exposed
FROM gold_event_exposure
QUALIFY rank <= 10
