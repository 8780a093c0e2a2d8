"""Predefined queries over a data folder that contains one ``NAME.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in plain SQL
have an equivalent DuckDB statement alongside them, and the tests check that both return the same result.
"""
