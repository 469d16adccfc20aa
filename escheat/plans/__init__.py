"""Batch jobs. Each takes a SparkSession and the data sources, and returns a DataFrame.

Each ``_sql`` module holds DuckDB SQL reference implementations of its sibling module's jobs, used by the tests.
"""
