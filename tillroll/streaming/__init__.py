"""Incremental versions of ingestion and the reports on Structured Streaming."""
