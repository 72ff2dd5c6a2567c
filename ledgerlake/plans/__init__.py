"""Predefined jobs. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Jobs that write tables use the given ``warehouse``, or create one under the cluster's shared folder.
No job modifies its input. Each module has a companion ``_sql`` module with equivalent DuckDB
queries; the tests compare their results.
"""
