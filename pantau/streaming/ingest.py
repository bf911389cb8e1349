"""Continuous merges of the raw fact feeds into the current tables.

The feed folder is read as an append-only file stream. Each micro-batch is
reduced to one row per key, then merged with the day partitions of the
current table it touches, and those partitions are overwritten (dynamic
partition overwrite). The merge only keeps extremes per key, so it is
idempotent: a micro-batch replayed after a failure, late rows, corrections
and any batch boundaries all give the same table. Nothing is dropped for
lateness, so no watermark is used.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pantau.operators.current import (
    ATTENDANCE_COLUMNS, SCORE_COLUMNS, merge_attendance_state, merge_score_state, normalise_attendance,
)
from pantau.session import require_checkpoint_dir
from pantau.sources.schemas import SCHEMAS
from pantau.sources.tables import table_path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _days(rows: DataFrame) -> list:
    """The days that a micro-batch touches, as values: with them the scan reads only their partitions.

    There are at most as many as calendar days in the feed.
    """
    return [r["day"] for r in rows.select("day").distinct().collect()]


def merge_into(spark: SparkSession, batch: DataFrame, path: str, merge) -> None:
    """Merge a batch of versions into the day-partitioned table at ``path`` (created when absent).

    ``merge`` is a state-keeping reduction whose output can be merged again.
    Only the days present in the batch are read back and rewritten, so a
    micro-batch costs in proportion to the days it touches, not to the table.
    """
    reduced = merge(batch)
    columns = reduced.columns
    if _exists(spark, path):
        stored = StructType(list(reduced.schema.fields))
        old = spark.read.schema(stored).parquet(path).where(F.col("day").isin(_days(reduced))).select(*columns)
        # Materialise before overwriting: the new partitions must not be computed from files being replaced.
        merged = merge(old.unionByName(reduced.select(*columns))).checkpoint(eager=True)
    else:
        merged = reduced
    (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None) -> DataFrame:
    """File stream over a feed folder; a feed stored as one file is watched in its parent folder."""
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if _is_dir(spark, source):
        return reader.load(source)
    parent, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(parent)


def start_score_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge the assessments feed at ``source`` into the current score table at ``out_path``."""
    require_checkpoint_dir(spark)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("score").isNotNull()).select(*SCORE_COLUMNS)
        merge_into(spark, rows, out_path, merge_score_state)

    writer = (_stream(spark, source, "assessments", files_per_batch).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_attendance_stream(spark: SparkSession, source: str, out_path: str, rejects_path: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Merge the attendance feed at ``source`` into the current attendance table; write rejects per batch."""
    require_checkpoint_dir(spark)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = normalise_attendance(batch.select(*ATTENDANCE_COLUMNS))
        bad = batch.join(rows.where(F.col("status").isNull()).select("attendance_id"), "attendance_id", "left_semi")
        # One folder per micro-batch, overwritten on replay, so rejects are recorded exactly once.
        (bad.withColumn("reason", F.lit("invalid_status")).write.mode("overwrite")
         .parquet(os.path.join(rejects_path, f"batch={epoch_id}")))
        merge_into(spark, rows.where(F.col("status").isNotNull()), out_path, merge_attendance_state)

    writer = (_stream(spark, source, "attendance", files_per_batch).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(require_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def score_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the score stream over ``folder``'s assessments feed to completion and read the merged table."""
    run = _run_folder(spark, "score-stream")
    out = os.path.join(run, "current_assessments")
    q = start_score_stream(spark, table_path(folder, "assessments"), out, os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out).select(*SCORE_COLUMNS)


def attendance_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the attendance stream over ``folder``'s feed to completion and read the merged table."""
    run = _run_folder(spark, "attendance-stream")
    out = os.path.join(run, "current_attendance")
    q = start_attendance_stream(spark, table_path(folder, "attendance"), out, os.path.join(run, "rejects"),
                                os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out).select(*ATTENDANCE_COLUMNS)


def start_submission_stream(spark: SparkSession, tables_folder: str, source: str, kind: str, out_path: str,
                            checkpoint: str, alerts_path: str | None = None, files_per_batch: int | None = None,
                            available_now: bool = True, rejects_path: str | None = None) -> StreamingQuery:
    """Apply nested daily submissions arriving as JSON files to a stored current fact table.

    Each file line is one submission: ``submission_id``, ``actor_id`` and the
    form ``body`` (a JSON object). ``kind`` is 'scores' or 'attendance'. Every
    micro-batch is flattened, validated and merged by key into the day
    partitions it touches of the current table at ``out_path`` (seeded from
    ``tables_folder`` on the first batch). Attendance batches also write the
    alerts they raise, one folder per batch that a replay overwrites, and never
    alert a (student, day) that an earlier batch alerted. Refused forms and items go to
    ``rejects_path`` with a reason, if given.
    """
    from pantau.plans import submissions
    from pantau.sources.tables import load_tables

    require_checkpoint_dir(spark)
    if kind not in ("scores", "attendance"):
        raise ValueError(f"unknown submission kind {kind!r}")
    t = load_tables(spark, tables_folder)
    table = "assessments" if kind == "scores" else "attendance"
    columns = list(SCORE_COLUMNS if kind == "scores" else ATTENDANCE_COLUMNS)
    schema = "submission_id BIGINT, actor_id BIGINT, body STRING"

    def current() -> DataFrame:
        if _exists(spark, out_path):
            return spark.read.parquet(out_path).select(*columns)
        from pantau.operators.current import current_attendance, current_scores

        return current_scores(t.assessments) if kind == "scores" else current_attendance(t.attendance)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        items, refused = submissions.flatten_submissions(batch, kind)
        now = F.current_timestamp().cast("timestamp_ntz")
        cur = current()
        # The first batch writes the seeded table whole; later ones read and rewrite only the days they touch.
        days = _days(items.select(F.col("tanggal").try_cast("date").alias("day"))) if _exists(spark, out_path) else None
        if kind == "scores":
            new, bad = submissions.upsert_assessments(t, cur, items, now, days=days)
        else:
            sent = None
            if alerts_path and _exists(spark, alerts_path):
                # A replayed batch must not take its own first run's alerts for earlier ones.
                sent = (spark.read.schema("student_id long, day date, batch long").parquet(alerts_path)
                        .where(F.col("batch") < epoch_id).select("student_id", "day"))
            new, alerts, bad = submissions.upsert_attendance(t, cur, items, now, sent_alerts=sent, days=days)
            if alerts_path:
                alerts = alerts.checkpoint(eager=True)
                alerts.write.mode("overwrite").parquet(os.path.join(alerts_path, f"batch={epoch_id}"))
        if rejects_path:
            (refused.select("submission_id", F.lit(None).cast("int").alias("position"), "reason").unionByName(bad)
             .write.mode("overwrite").parquet(os.path.join(rejects_path, f"batch={epoch_id}")))
        new = new.checkpoint(eager=True)
        (new.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(out_path))

    reader = spark.readStream.schema(schema).format("json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = reader.load(source).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
