SELECT source, _ingested_at::DATE AS poll_date, event_id, latitude, longitude, brightness, frp,
    confidence, acq_date, acq_time, satellite, daynight, _ingested_at
FROM firms_fires
WHERE poll_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-27'
