"""Predefined queries over a directory of input tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that publish tables use their own
scratch warehouse. A `*_SQL` constant next to a query is its DuckDB equivalent, which the tests use
as the reference for the expected result.
"""
