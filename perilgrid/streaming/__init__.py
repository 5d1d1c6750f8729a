"""Structured Streaming versions of the batch loads, and live metrics computed from the feeds."""
