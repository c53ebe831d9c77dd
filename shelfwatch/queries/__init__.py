"""Predefined queries over a directory of tracker tables, each called as ``query(spark, data_dir)``.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
It is a reference implementation written for simplicity rather than scale, and the tests check the query against it.
"""
