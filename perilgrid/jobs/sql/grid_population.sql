WITH pixels AS (
    SELECT *
    FROM population_pixels
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND population >= 0 AND NOT isnan(population)
),
projected AS (
    SELECT *,
        m * sin(radians(latitude)) AS rf,
        n * fmod(longitude + 180, 360) / 360 - rf / 2 AS qf,
        floor(qf + 0.5)::BIGINT AS q0,
        floor(rf + 0.5)::BIGINT AS r0,
        floor(-qf - rf + 0.5)::BIGINT AS s0,
        abs(q0 - qf) > greatest(abs(r0 - rf), abs(s0 - (-qf - rf))) AS fix_q,
        if(fix_q, -r0 - s0, q0) AS q,
        if(NOT fix_q AND abs(r0 - rf) > abs(s0 - (-qf - rf)), -q0 - s0, r0) AS r,
        (res * 281474976710656 + (r + 8388608) * 16777216 + (q % n + n) % n)::VARCHAR AS cell
    FROM pixels,
        (VALUES (7, 14201, 3479.7429528377193e0)) AS grids(res, n, m)
)
SELECT cell AS h3_index_res7, year, sum(population) AS population, count(*) AS pixel_count
FROM projected
GROUP BY cell, year
