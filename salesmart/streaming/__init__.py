"""Incremental ingest, cleaning and KPI maintenance with Structured Streaming."""
