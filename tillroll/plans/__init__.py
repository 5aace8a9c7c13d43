"""Composed jobs: reports, ingestion runs and warehouse maintenance."""
