"""Monthly class reports as documents: one file per class, registered once all files are there."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_MONTH, DEFAULT_NOW, DEFAULT_YEAR
from pantau.operators.ids import assign_ids, max_id
from pantau.plans.edits import with_audit_rows
from pantau.plans.job import job
from pantau.plans.progress import class_narrative, class_report
from pantau.session import require_checkpoint_dir
from pantau.sources.sinks import publish_under_checkpoints, write_documents
from pantau.sources.tables import Tables

STUDENT = ["student_id", "name", "kognitif", "sosial", "motorik", "komunikasi", "bina_diri", "hadir", "sakit", "izin", "alpha"]


def class_documents(t: Tables, month: int, year: int) -> DataFrame:
    """One row per active class: its students' month nested, by id, and the sentence that sums it up."""
    students = class_report.frame(t, month=month, year=year).groupBy("class_id").agg(
        F.array_sort(F.collect_list(F.struct(*STUDENT))).alias("students"))
    empty = F.array().cast(students.schema["students"].dataType)
    period = f"{year:04d}-{month:02d}"
    classes = t.school_classes.where("active").select("class_id", F.col("name").alias("class_name"), "level_name")
    return (classes.join(students, "class_id", "left").join(class_narrative.frame(t, month=month, year=year).select("class_id", "narrative"), "class_id", "left")
            .withColumn("students", F.coalesce("students", empty))
            .select("class_id", "class_name", "level_name", F.lit(period).alias("period"),
                    F.concat(F.lit(f"Laporan Kelas {period} - "), "class_name").alias("title"),
                    F.size("students").cast("long").alias("student_count"), "students", "narrative"))


@job
def publish_class_reports(t: Tables, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR, now=DEFAULT_NOW, author: int = 1,
                          folder: str | None = None) -> DataFrame:
    """Write the monthly report of every active class as a document, register them all, and return them with their paths.

    ``folder`` is a new folder for the documents, by default one under the shared folder for
    intermediate tables. Reports and audit rows are published after the last document is written, so
    no report names a file that isn't there.
    """
    folder = folder or os.path.join(require_checkpoint_dir(t.spark), f"class-reports-{uuid.uuid4().hex}")
    documents = class_documents(t, month, year).checkpoint()
    rows = documents.join(write_documents(documents, folder, "class_id"), "class_id")
    new = assign_ids(rows.drop("students", "narrative"), "class_id", "report_id", max_id(t.reports, "report_id"))
    author_id, at = F.lit(author).cast("long"), F.lit(now).cast("timestamp_ntz")
    reports = new.select("report_id", "title", F.lit("Kelas").alias("kind"), "period", "class_id", author_id.alias("created_by"), "file_path",
                         F.col("student_count").cast("int").alias("student_count"), F.when(F.col("student_count") > 0, 1).otherwise(0).alias("class_count"),
                         F.lit("Final").alias("status"), at.alias("created_at"))
    audit = new.select(F.col("report_id").alias("seq"), author_id.alias("user_id"), F.lit("Generate Laporan").alias("action"), F.col("title").alias("detail"))
    publish_under_checkpoints(t.spark, {"reports": t.reports.unionByName(reports), "activity_log": with_audit_rows(t, audit, now)})
    return rows.select("class_id", "class_name", "level_name", "period", "title", "student_count", "students", "narrative", "file_path")
