"""Predefined queries over the house, car, category, loan and flower tables.

Every query takes a SparkSession and the directory that holds the tables as ``<name>.parquet``. Queries that can
be expressed in SQL have a ``*_SQL`` constant with a DuckDB reference implementation, and the tests compare the two.
"""
