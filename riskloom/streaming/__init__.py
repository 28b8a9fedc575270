"""Structured Streaming jobs for incremental ingestion, alerting and scoring."""
