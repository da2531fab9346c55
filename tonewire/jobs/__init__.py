"""Batch jobs that update the serving model and the result table."""
