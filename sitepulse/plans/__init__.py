"""Predefined queries over a directory of archived tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables, files or
models use a new subdirectory of the session's shared directory. Each ``*_sql`` module provides
DuckDB reference SQL for the corresponding query module, and the tests compare their results.
"""
