"""Structured Streaming jobs that keep Bronze, Silver and Gold current as snapshots land."""
