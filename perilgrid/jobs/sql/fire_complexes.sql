-- uses: bronze_firms index_cells
WITH RECURSIVE nodes AS (
    SELECT event_id AS node, acq_date, frp, h3_index_res7,
        h3_index_res7::BIGINT % 16777216 AS q, h3_index_res7::BIGINT // 16777216 AS r
    FROM bronze_firms
    JOIN index_cells USING (latitude, longitude)
    WHERE acq_date IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
),
links AS MATERIALIZED (
    SELECT a.node AS here, b.node AS there
    FROM nodes AS a,
        (VALUES (0, 0), (1, 0), (0, 1), (1, -1), (-1, 0), (0, -1), (-1, 1)) AS steps(dq, dr),
        nodes AS b
    WHERE b.q = (a.q + dq + 14201) % 14201 AND b.r = a.r + dr AND abs(a.acq_date - b.acq_date) <= 1
),
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT links.there, min(changed.label)
    FROM labels AS changed
    JOIN links ON links.here = changed.node
    JOIN recurring.labels AS known ON known.node = links.there
    WHERE changed.label < known.label
    GROUP BY links.there
)
SELECT label AS complex_id, count(*) AS detections, count(DISTINCT h3_index_res7) AS cells,
    min(acq_date) AS first_date, max(acq_date) AS last_date, coalesce(sum(frp), 0) AS total_frp
FROM nodes
JOIN labels USING (node)
GROUP BY label
