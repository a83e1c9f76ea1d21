"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Jobs that persist data take an ``output`` directory. Pass the same directory on every run to keep its tables
up to date; if omitted, the run writes to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` module next to a job module contains a DuckDB SQL reference implementation that tests compare against.
"""
