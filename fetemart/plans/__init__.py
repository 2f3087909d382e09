"""Batch jobs for the marketplace.

Each job takes a SparkSession and the directory of sheet exports, and returns a DataFrame. Jobs
that persist data also take ``output_dir``, which defaults to a new scratch directory.
Each package's ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
