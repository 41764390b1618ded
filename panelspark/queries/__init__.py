"""Predefined jobs that run on a folder of input tables.

Each takes a SparkSession and the input folder and returns a DataFrame. Jobs that persist output write to
``out``, which defaults to a new folder under ``spark.checkpoint.dir``, and log the output path.

Each companion ``*_sql`` module provides DuckDB SQL reference implementations for the tests.
"""
