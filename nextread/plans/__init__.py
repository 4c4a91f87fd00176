"""Batch jobs that read configured tables, apply operators and write the results."""
