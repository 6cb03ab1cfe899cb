"""Predefined queries over the message archive.

Each query takes a SparkSession and `sf_dir`, the directory containing the tables defined in
`wordkin.sources.tables`, and returns a DataFrame. Jobs write their output to a scratch directory on
shared storage. Queries that can be expressed in plain SQL have a matching constant with the DuckDB
equivalent, and the tests compare the two results.
"""
