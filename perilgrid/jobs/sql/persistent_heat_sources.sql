-- uses: conform_firms index_cells
SELECT h3_index_res7, count(DISTINCT event_date) AS days_burning, min(event_date) AS first_date,
    max(event_date) AS last_date, count(*) AS detections,
    count(*) FILTER (severity_level IN ('high', 'critical')) AS severe_detections,
    avg(extra_frp) AS mean_frp
FROM conform_firms
JOIN index_cells USING (latitude, longitude)
WHERE event_date IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
GROUP BY h3_index_res7
HAVING days_burning >= 14
