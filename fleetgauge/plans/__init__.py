"""Batch jobs, organised as one subpackage per subject area.

A job is a function that takes a Spark session and an input folder and returns a DataFrame. Jobs
that write output also take ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Each subpackage's ``sql`` module holds equivalent DuckDB queries, and the
tests compare the results of the two implementations.
"""
