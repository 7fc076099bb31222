"""Predefined reports and jobs that run against a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write data use a new
scratch warehouse and return the stored rows. Each module has a companion ``_sql`` module with equivalent
DuckDB queries, which the tests use to compute expected results.
"""
