"""Structured Streaming versions of the log ingest and the running reports."""
