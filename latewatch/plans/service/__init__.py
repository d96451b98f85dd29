"""Health, latency and load reports for the online service."""
