"""Predefined queries: functions that take ``(spark, folder)`` and return a DataFrame.

Each query reads the Parquet tables in ``folder`` with the default settings. Queries that run a job
write to a new scratch path in the session's shared folder and return the stored result, so they
never modify production output. Most have an equivalent DuckDB SQL statement that the tests use as
a reference implementation. These statements follow the definitions directly and are not tuned for scale.
"""
