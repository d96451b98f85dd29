"""Classifier types that the jobs can serve in addition to the boosted trees in `latewatch.model`."""
