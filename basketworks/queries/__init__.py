"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. If a query can be expressed in plain SQL,
the matching ``*_sql`` module contains a DuckDB reference query, and the tests compare their results.
"""
