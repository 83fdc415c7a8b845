"""Batch jobs.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each job module has a matching ``_sql`` module with equivalent DuckDB SQL queries. The tests check
that both produce the same results.
"""
