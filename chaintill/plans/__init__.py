"""Predefined queries. Each takes `(spark, folder)` and returns a DataFrame.

`folder` holds the input tables and is never modified: plans that write output use scratch storage
and return the written data. Each module has a companion `*_sql` module with equivalent DuckDB
queries, which the tests use as reference implementations.
"""
