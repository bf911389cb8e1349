"""Calling convention of the report jobs.

Each report is written as a function of a :class:`Tables` bundle and keyword
parameters. The ``job`` decorator lets the same function also be called with
a Spark session and the folder holding the tables, which is how a scheduler
or a notebook runs it: ``student_recap(spark, "/data/school", month=3, year=2025)``.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession

from pantau.sources.tables import Tables, load_tables


def job(fn):
    @functools.wraps(fn)
    def run(source, folder: str | None = None, /, **params):
        if isinstance(source, Tables):
            tables = source
        elif isinstance(source, SparkSession):
            if folder is None:
                raise TypeError(f"{fn.__name__}: pass the folder holding the tables")
            tables = load_tables(source, folder)
        else:
            raise TypeError(f"{fn.__name__}: expected Tables or SparkSession, got {type(source)!r}")
        return fn(tables, **params)

    run.frame = fn
    return run
