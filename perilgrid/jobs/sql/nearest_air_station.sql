-- uses: bronze_openaq conform_firms
WITH stations AS (
    SELECT location_id, latitude, longitude
    FROM bronze_openaq
    WHERE latitude <> 0 OR longitude <> 0
    GROUP BY location_id, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY count(*) DESC, latitude, longitude
    ) = 1
),
fires AS (
    SELECT *
    FROM conform_firms
    WHERE severity_level IN ('high', 'critical') AND (latitude <> 0 OR longitude <> 0)
),
pairs AS (
    SELECT hazard_id, location_id,
        2 * 6371.0072 * asin(sqrt(least(1,
            pow(sin(radians(s.latitude - f.latitude) / 2), 2)
            + cos(radians(f.latitude)) * cos(radians(s.latitude))
            * pow(sin(radians(s.longitude - f.longitude) / 2), 2)))) AS distance_km
    FROM fires AS f
    JOIN stations AS s ON s.latitude BETWEEN f.latitude - 1 AND f.latitude + 1
    WHERE distance_km <= 100
)
SELECT hazard_id, location_id, distance_km
FROM fires
LEFT JOIN pairs USING (hazard_id)
QUALIFY row_number() OVER (PARTITION BY hazard_id ORDER BY distance_km, location_id) = 1
