"""Spark jobs, organized into one package per domain.

A job is a function that takes `(spark, input_dir)`, reads raw tables and returns its result. Most are thin
wrappers around a DataFrame transformation that can be reused with other data sources. Each package's `sql`
module provides equivalent DuckDB queries, and the tests compare the results of the two implementations.
"""
