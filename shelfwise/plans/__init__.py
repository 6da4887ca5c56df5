"""Batch jobs: each takes DataFrames, applies operators and publishes tables at a location."""
