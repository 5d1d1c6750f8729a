-- The silver rows, with their type, level and country in the common vocabulary beside them.
-- uses: silver_hazard_events
SELECT *,
    coalesce(CASE WHEN source = 'eonet' THEN MAP {
        'wildfires': 'wildfire', 'volcanoes': 'volcano', 'floods': 'flood',
        'earthquakes': 'earthquake'
    }[hazard_type] END, hazard_type) AS new_type,
    CASE WHEN source <> 'gdacs' THEN severity_level WHEN severity_level = 'red' THEN 'critical'
        WHEN severity_level = 'orange' THEN 'high' ELSE 'low' END AS new_level,
    coalesce(CASE WHEN source = 'openaq' THEN
        MAP {'IN': 'IND', 'PK': 'PAK', 'BD': 'BGD', 'NP': 'NPL', 'LK': 'LKA', 'CN': 'CHN'}
    [country_iso3] END, country_iso3) AS new_country
FROM silver_hazard_events
