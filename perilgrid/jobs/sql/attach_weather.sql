-- uses: silver_hazard_events
WITH observed AS (
    SELECT hazard_id, fetched_at,
        nullif(temperature_2m, 'NaN'::DOUBLE) AS temperature_2m,
        nullif(relative_humidity, 'NaN'::DOUBLE) AS relative_humidity,
        nullif(wind_speed_10m, 'NaN'::DOUBLE) AS wind_speed_10m,
        nullif(wind_direction_10m, 'NaN'::DOUBLE) AS wind_direction_10m,
        nullif(precipitation, 'NaN'::DOUBLE) AS precipitation,
        weather_code
    FROM weather_observations
),
latest AS (SELECT DISTINCT ON (hazard_id) * FROM observed ORDER BY ALL DESC NULLS LAST)
SELECT hazard_id, hazard_type, severity_level, event_time, latest.* EXCLUDE (hazard_id)
FROM silver_hazard_events
LEFT JOIN latest USING (hazard_id)
