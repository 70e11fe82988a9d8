"""Predefined queries that take a SparkSession and a landing directory and return a DataFrame.

A plan connects a dataset to a report or job using the domain's default settings. Plans that run a
job write their tables under the shared scratch directory and read the result back from them.
To restrict the time range, pass ``sources.landed.During(data_dir, start, end)`` as the directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
