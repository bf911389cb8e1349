"""Repeated-absence alerts raised continuously as attendance arrives.

For each student the three latest records are kept, each with the version from
which on it has been unexcused. A row for an older day can't enter them, so
history is never scanned again. When all three are unexcused, the last of these versions is
the one that triggered the alert; it is sent once for the student and latest day.

Every micro-batch writes the records of the students it touches, and the
messages it sends, to folders of its own, and reads only those of earlier
batches. A batch that is replayed after a failure overwrites its own folders and sends
the same messages. Now and then a batch writes the records of all students, so that older folders needn't be read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantau.functions.periods import DEFAULT_NOW
from pantau.operators.current import ATTENDANCE_COLUMNS, normalise_attendance
from pantau.operators.ids import assign_ids, max_id
from pantau.operators.lookups import kepsek_recipient
from pantau.plans.attendance import ALERT_BODY, ALERT_SUBJECT
from pantau.session import require_checkpoint_dir
from pantau.sources.schemas import SCHEMAS
from pantau.sources.tables import load_tables, table_path
from pantau.streaming.ingest import _exists, _stream

VERSION = "struct<created_at: timestamp_ntz, attendance_id: bigint, recorded_by: bigint>"
#: A student's record of a day: the current version, and the one since which it has been Alpha (NULL if it isn't).
RECORDS = f"student_id bigint, day date, status string, version {VERSION}, since {VERSION}"
KEEP = 3
#: Batches after which the records of all students are written again.
WHOLE_EVERY = 100


def as_records(attendance: DataFrame) -> DataFrame:
    """Raw attendance rows as records of one version each; rows with an invalid status are left out."""
    rows = normalise_attendance(attendance.select(*ATTENDANCE_COLUMNS)).where("status is not null")
    version = F.struct("created_at", "attendance_id", "recorded_by")
    return rows.select("student_id", "day", "status", version.alias("version"), F.when(F.col("status") == "Alpha", version).alias("since"))


def latest_records(records: DataFrame) -> DataFrame:
    """The current records of each student's three latest days, out of any versions of them.

    A version that is older than the stored one changes nothing, as it would have
    come too late when it arrived.
    """
    other = F.max(F.when(F.col("since").isNull(), F.col("version"))).over(Window.partitionBy("student_id", "day"))
    unbroken = F.when(F.col("_other").isNull() | (F.col("version") > F.col("_other")), F.col("since"))
    merged = records.withColumn("_other", other).groupBy("student_id", "day").agg(
        F.max(F.struct("version", "status")).alias("_last"), F.min(unbroken).alias("since"))
    rank = F.row_number().over(Window.partitionBy("student_id").orderBy(F.desc("day")))
    return (merged.select("student_id", "day", "_last.status", "_last.version", "since").withColumn("_rank", rank)
            .where(F.col("_rank") <= KEEP).drop("_rank"))


def due_alerts(records: DataFrame) -> DataFrame:
    """(student_id, day, sender_id) of the students whose three latest records are all unexcused."""
    found = records.groupBy("student_id").agg(F.max("day").alias("day"), F.count("since").alias("n"), F.max("since").alias("_trigger"))
    return found.where(F.col("n") == KEEP).select("student_id", "day", F.col("_trigger.recorded_by").alias("sender_id"))


def _stored_records(spark: SparkSession, folder: str, epoch: int) -> DataFrame:
    """Each student's latest records as of before batch ``epoch``."""
    part = (epoch - 1) // WHOLE_EVERY
    path = os.path.join(folder, f"part={part}")
    if epoch == 0 or not _exists(spark, path):
        return spark.createDataFrame([], RECORDS)
    stored = spark.read.schema(f"{RECORDS}, batch long").parquet(path).where(F.col("batch") < epoch)
    last = F.max("batch").over(Window.partitionBy("student_id"))
    return stored.withColumn("_last", last).where("batch = _last").drop("batch", "_last")


def start_alert_stream(spark: SparkSession, tables_folder: str, feed: str, alerts_path: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True, now=DEFAULT_NOW) -> StreamingQuery:
    """Raise alerts from the attendance feed at ``feed``, as messages under ``alerts_path`` that go on from the stored ones."""
    require_checkpoint_dir(spark)
    t = load_tables(spark, tables_folder)
    names, recipient = t.students.select("student_id", "name"), kepsek_recipient(t)
    sent_path, records_path = os.path.join(alerts_path, "messages"), os.path.join(alerts_path, "records")

    def each_batch(batch: DataFrame, epoch: int) -> None:
        new = as_records(batch)
        stored = _stored_records(spark, records_path, epoch)
        whole = epoch % WHOLE_EVERY == 0
        if not whole:
            stored = stored.join(new.select("student_id").distinct(), "student_id", "left_semi")
        records = latest_records(stored.unionByName(new)).checkpoint()
        earlier = _sent(spark, sent_path).where(F.col("batch") < epoch)
        due = due_alerts(records).join(earlier.select("student_id", "day"), ["student_id", "day"], "left_anti")
        alerts = (due.join(names, "student_id", "left").withColumn("recipient_id", recipient.scalar()).where("recipient_id is not null"))
        ids = max_id(t.messages.select("message_id").unionByName(earlier.select("message_id")), "message_id")
        messages = assign_ids(alerts, "student_id", "message_id", ids).select(
            "message_id", "sender_id", "recipient_id", "student_id", F.lit(ALERT_SUBJECT).alias("subject"),
            F.format_string(ALERT_BODY, F.col("name")).alias("body"), F.lit(False).alias("is_read"),
            F.lit(None).cast("timestamp_ntz").alias("read_at"), F.lit(now).cast("timestamp_ntz").alias("created_at"), "day")
        records.write.mode("overwrite").parquet(os.path.join(records_path, f"part={epoch // WHOLE_EVERY}", f"batch={epoch}"))
        messages.write.mode("overwrite").parquet(os.path.join(sent_path, f"batch={epoch}"))

    writer = (_stream(spark, feed, "attendance", files_per_batch).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _sent(spark: SparkSession, path: str) -> DataFrame:
    """Messages that the batches of a stream have sent, with the alerted day and the batch."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["messages"].fields)
    schema = f"{fields}, day date, batch long"
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return _sent(spark, os.path.join(alerts_path, "messages")).select("student_id", "day", "sender_id", "recipient_id", "subject", "body")


def read_messages(spark: SparkSession, tables_folder: str, alerts_path: str) -> DataFrame:
    """The messages table with the alerts of the stream appended."""
    messages = load_tables(spark, tables_folder).messages
    return messages.unionByName(_sent(spark, os.path.join(alerts_path, "messages")).select(*messages.columns))


def absence_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream over ``folder``'s attendance feed to completion and read the alerts."""
    run = os.path.join(require_checkpoint_dir(spark), f"alert-stream-{uuid.uuid4().hex[:12]}")
    alerts = os.path.join(run, "alerts")
    q = start_alert_stream(spark, folder, table_path(folder, "attendance"), alerts, os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return read_alerts(spark, alerts)
