"""Look up a job's DuckDB statement in its package's ``sql`` module."""

from importlib import import_module

from fleetgauge.jobs import JOBS


def get_sql_statement(job_name: str) -> str:
    package, _, _ = JOBS[job_name].__module__.rpartition(".")
    return getattr(import_module(f"{package}.sql"), job_name.upper())
