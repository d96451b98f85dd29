"""Ingest requests and diagnose data quality issues in the payloads that integrations send."""
