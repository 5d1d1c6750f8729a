"""Models trained on the feeds: forecasting, correction, classification and fault detection."""
