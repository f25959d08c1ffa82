"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job or a stream write
to a new scratch folder and return the stored output. ``sql/`` contains independently written DuckDB
equivalents, which the tests use as reference implementations.
"""
