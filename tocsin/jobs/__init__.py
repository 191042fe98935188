"""Idempotent batch jobs. Each takes paths and publishes its tables in a single commit."""
