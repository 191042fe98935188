"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans that run a job use a scratch store and return the job's output. Where a result can be
expressed in plain SQL, the matching ``_sql`` module has a DuckDB query as an independent check.
"""
