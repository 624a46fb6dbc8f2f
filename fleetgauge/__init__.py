"""Periodic transport statistics on Apache Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations,
``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` the streaming jobs that
ingest files from a landing directory.
"""
