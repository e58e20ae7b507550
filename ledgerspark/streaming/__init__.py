"""Structured Streaming forms of the ingest, alert, quote and form-post jobs."""
