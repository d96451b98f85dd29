"""Validate and monitor models before, during and after a release."""
