"""Writers: partitioned fact tables, nested JSON exports and atomic multi-table publishes.

Writes never go over their input. A change that touches several tables
writes each new table under a fresh version folder and marks the version as
published only after every table is written, so readers either see the whole
change or none of it.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.functions.periods import month_key
from pantau.session import require_checkpoint_dir
from pantau.sources.schemas import SCHEMAS

PUBLISHED_MARKER = "_PUBLISHED"


def write_by_month(df: DataFrame, path: str, day_col: str = "day", mode: str = "errorifexists") -> str:
    """Write a fact table partitioned by the 'yyyy-MM' month of ``day_col``."""
    out = df.withColumn("month", month_key(day_col))
    out.hint("rebalance", "month").write.mode(mode).partitionBy("month").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: str | list[str], mode: str = "errorifexists") -> str:
    cols = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path)
    return path


def export_nested_json(df: DataFrame, path: str, group_by: str, items: str = "rows",
                       mode: str = "errorifexists") -> str:
    """Export ``df`` as JSON lines, one object per ``group_by`` value with its rows nested under ``items``."""
    others = [c for c in df.columns if c != group_by]
    nested = df.groupBy(group_by).agg(F.collect_list(F.struct(*others)).alias(items))
    nested.write.mode(mode).json(path)
    return path


def write_documents(df: DataFrame, folder: str, key: str) -> DataFrame:
    """Write each row of ``df`` as a JSON document of its own, and return ``key`` and ``file_path`` of each.

    ``key`` tells the rows apart and is never NULL. A document's path follows from
    its key: a folder that holds that document alone.
    """
    path = F.concat(F.lit(f"{folder}/document="), F.col(key).cast("string"))
    df.withColumn("document", F.col(key)).repartition(key).write.mode("errorifexists").partitionBy("document").json(folder)
    return df.select(key, path.alias("file_path"))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], folder: str,
                   fact_days: dict[str, str] | None = None) -> str:
    """Write every frame under a new version folder, then mark the version published.

    Returns the version folder. The marker is written last, so a failure
    part-way leaves an unpublished folder that readers ignore.
    """
    version = os.path.join(folder, f"v-{uuid.uuid4().hex[:12]}")
    fact_days = fact_days or {}
    for name, df in frames.items():
        path = os.path.join(version, f"{name}.parquet")
        if name in SCHEMAS and set(SCHEMAS[name].fieldNames()) == set(df.columns):
            df = df.select(*SCHEMAS[name].fieldNames())
        if name in fact_days:
            write_by_month(df, path, fact_days[name])
        else:
            df.write.mode("errorifexists").parquet(path)
    fs, marker = _hadoop_fs(spark, os.path.join(version, PUBLISHED_MARKER))
    stream = fs.create(marker, False)
    stream.write(bytearray(json.dumps(sorted(frames)).encode()))
    stream.close()
    return version


def is_published(spark: SparkSession, version: str) -> bool:
    fs, marker = _hadoop_fs(spark, os.path.join(version, PUBLISHED_MARKER))
    return bool(fs.exists(marker))


def publish_under_checkpoints(spark: SparkSession, frames: dict[str, DataFrame], fact_days: dict[str, str] | None = None) -> str:
    """:func:`publish_tables` under the shared folder that the session names for intermediate tables."""
    return publish_tables(spark, frames, os.path.join(require_checkpoint_dir(spark), "published"), fact_days)
