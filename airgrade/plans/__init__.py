"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write tables also take ``out_dir``, which defaults to a new directory in the shared scratch space.
The ``*_sql`` modules hold equivalent DuckDB queries, which the tests compare the jobs against.
"""
