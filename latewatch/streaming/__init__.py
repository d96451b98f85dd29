"""Structured Streaming jobs.

Each `start_...` function takes streaming DataFrames and a directory for its output tables and checkpoint,
and returns the running query. Functions that take `(spark, data_dir)` replay the stored tables through
those jobs in several deliveries, including one restart, and return the final result.

Sources have at-least-once delivery and unbounded lateness. No job sets a watermark, because that
would drop late rows.
"""
