-- The well-formed cells of the population grid, with their coordinates and centres.
-- uses: population_by_cell
SELECT *, try_cast(h3_index_res7 AS BIGINT) AS id, id % 16777216 AS q,
    id // 16777216 % 16777216 - 8388608 AS r,
    degrees(asin(greatest(-1, least(1, r / 3479.7429528377193e0)))) AS latitude,
    fmod(fmod(360 * (q + r / 2) / 14201, 360) + 360, 360) - 180 AS longitude
FROM population_by_cell
WHERE id::VARCHAR = h3_index_res7 AND id // 281474976710656 = 7 AND q < 14201
