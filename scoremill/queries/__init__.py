"""Predefined queries for every job: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Job output is written to a new scratch
directory. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
