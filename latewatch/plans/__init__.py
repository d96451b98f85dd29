"""End-to-end jobs and reports, grouped by subject.

The logic lives in functions that take DataFrames, models and output directories. Each is followed by a thin
`@job` wrapper that takes `(spark, data_dir)`, runs it on the standard tables and returns the result.
Jobs that need to write use a scratch directory.
"""
