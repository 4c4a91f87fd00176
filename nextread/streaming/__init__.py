"""Structured Streaming jobs that incrementally update stored results as files arrive.

Weights cover the full history and late data is always counted, so there are no watermarks.
Running totals are persisted in tables that other jobs can read, and each micro-batch appends only
its own pre-aggregated rows. Every step of a micro-batch is idempotent: on restart, Spark replays
the uncommitted batch without data loss or double counting.
"""
