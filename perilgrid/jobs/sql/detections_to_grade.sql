-- The fire detections that get a predicted confidence: all that aren't trained on.
-- uses: bronze_firms
SELECT event_id, confidence
FROM bronze_firms
WHERE (confidence IN ('low', 'nominal', 'high') AND acq_date < DATE '2024-01-21') IS NOT TRUE
