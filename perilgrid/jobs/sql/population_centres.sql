-- uses: cell_centres silver_hazard_events
WITH RECURSIVE nodes AS (
    SELECT h3_index_res7 AS node, q, r, pop_in_year, (
        SELECT count(*)
        FROM silver_hazard_events
        WHERE h3_index_res7 = dense.h3_index_res7 AND severity_level IN ('high', 'critical')
    ) AS severe
    FROM cell_centres AS dense
    WHERE pop_in_year >= 1500
),
links AS MATERIALIZED (
    SELECT a.node AS here, b.node AS there
    FROM nodes AS a,
        (VALUES (0, 0), (1, 0), (0, 1), (1, -1), (-1, 0), (0, -1), (-1, 1)) AS steps(dq, dr),
        nodes AS b
    WHERE b.q = (a.q + dq + 14201) % 14201 AND b.r = a.r + dr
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
SELECT label AS centre_id, count(*) AS cells, sum(pop_in_year) AS population,
    sum(severe)::BIGINT AS severe_events
FROM nodes
JOIN labels USING (node)
GROUP BY label
