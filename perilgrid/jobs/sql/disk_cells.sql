-- Every cell in the disk of every severe event that has an id.
-- uses: silver_hazard_events
WITH disks AS (
    SELECT hazard_id, ceil(affected_radius_km / 5.2e0)::INTEGER AS k,
        h3_index_res7::BIGINT % 16777216 AS q, h3_index_res7::BIGINT // 16777216 AS grid_row
    FROM silver_hazard_events
    WHERE severity_level IN ('high', 'critical') AND hazard_id IS NOT NULL
),
disk_rows AS (SELECT *, unnest(generate_series(-k, k)) AS dr FROM disks),
squares AS (SELECT *, unnest(generate_series(-k, k)) AS dq FROM disk_rows)
SELECT hazard_id,
    ((grid_row + dr) * 16777216 + ((q + dq) % 14201 + 14201) % 14201)::VARCHAR AS h3_index_res7,
    k, greatest(abs(dq), abs(dr), abs(dq + dr))::INTEGER AS ring
FROM squares
WHERE ring <= k
