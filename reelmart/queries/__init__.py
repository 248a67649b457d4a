"""Predefined queries. Each takes a SparkSession and the raw data directory and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``.
"""
