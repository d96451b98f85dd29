"""Readers and writers for input tables, output tables, audit logs and saved models."""
