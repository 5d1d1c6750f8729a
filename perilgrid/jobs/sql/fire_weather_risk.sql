-- uses: attach_weather
SELECT hazard_id, severity_level, event_time, temperature_2m, relative_humidity, wind_speed_10m,
    CASE WHEN temperature_2m BETWEEN -90 AND 60 AND relative_humidity BETWEEN 0 AND 100
        AND wind_speed_10m BETWEEN 0 AND 500
    THEN wind_speed_10m * 1000 / 3600 * (100 - relative_humidity) / 100
        * 6.112 * exp(17.67 * temperature_2m / (temperature_2m + 243.5)) END AS hot_dry_windy
FROM attach_weather
WHERE starts_with(hazard_id, 'firms_') AND severity_level IN ('high', 'critical')
