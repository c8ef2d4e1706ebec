"""Runnable jobs.

Every job takes a SparkSession and a ``source`` (a directory of Parquet tables or a catalog schema)
and returns a DataFrame. Jobs that write tables also take a target ``schema``; if it is omitted,
they create a new schema in the shared directory. ``sql/`` contains equivalent DuckDB queries.
"""
