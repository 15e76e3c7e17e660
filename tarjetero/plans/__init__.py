"""Predefined jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Each job module has a companion ``<module>_sql`` with DuckDB reference queries, which the tests
use to verify the results.
"""
