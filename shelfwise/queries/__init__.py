"""Uniform entry points for every job and operator: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet`` and is treated as read-only. A query
that runs a job publishes to a new scratch folder and reads its result back from there.

Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a
DuckDB reference implementation, and the tests compare the two.
"""
