"""Audit table maintenance and prediction tracing."""
