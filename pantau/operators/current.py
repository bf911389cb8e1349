"""Current state of the two daily fact feeds.

The raw feeds hold every submitted version of a row. The *current* table keeps
one row per stored key, last write winning:

* scores: key (student, day, aspect); rows with a NULL score never overwrite;
  the latest ``updated_at`` wins, ties by higher score, then higher id; the id
  and ``created_at`` come from the key's earliest version.
* attendance: key (student, day); the status is trimmed and matched ignoring
  case (other values are rejected); the latest ``created_at`` wins, ties by
  higher id; the id and ``created_at`` come from the earliest version.

Both are one ``groupBy`` on the key with the greatest and least of structs that
begin with the ordering, so that each value moves once: a single shuffle with
map-side partial aggregation, no window sort.
Because the reduction only picks extremes, it is idempotent: replaying any
subset of the feed, in any order or batching, gives the same table, which is
what makes the streaming merge safe to retry. The ``*_state`` variants also
keep the winning version's ordering key, so a stored current table can be
merged again with newer versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.text import canonical_status

SCORE_KEY = ("student_id", "day", "aspect_id")
ATTENDANCE_KEY = ("student_id", "day")

SCORE_COLUMNS = ("assessment_id", "student_id", "teacher_id", "day", "aspect_id", "score", "note",
                 "created_at", "updated_at")
ATTENDANCE_COLUMNS = ("attendance_id", "student_id", "class_id", "day", "status", "remark", "recorded_by",
                      "created_at")


def merge_score_state(rows: DataFrame) -> DataFrame:
    """Reduce score versions to one row per key, keeping the winning version's id as ``latest_id``.

    ``rows`` has the assessments columns and no NULL scores, and may itself be
    the output of this function: the winner is ordered by (updated_at, score,
    latest_id) and the first version by (created_at, assessment_id), so merging
    a merged table with newer versions gives the same result as merging all
    versions at once.
    """
    if "latest_id" not in rows.columns:
        rows = rows.withColumn("latest_id", F.col("assessment_id"))
    latest = F.max(F.struct("updated_at", "score", "latest_id", "teacher_id", "note"))
    first = F.min(F.struct("created_at", "assessment_id"))
    return (rows.groupBy(*SCORE_KEY)
            .agg(latest.alias("_l"), first.alias("_f"))
            .select(F.col("_f.assessment_id").alias("assessment_id"), "student_id",
                    F.col("_l.teacher_id").alias("teacher_id"), "day", "aspect_id",
                    F.col("_l.score").alias("score"), F.col("_l.note").alias("note"),
                    F.col("_f.created_at").alias("created_at"), F.col("_l.updated_at").alias("updated_at"),
                    F.col("_l.latest_id").alias("latest_id")))


def merge_scores(rows: DataFrame) -> DataFrame:
    """Reduce score versions to the current score rows (the assessments columns)."""
    return merge_score_state(rows).select(*SCORE_COLUMNS)


def current_scores(assessments: DataFrame) -> DataFrame:
    """The current score table from the raw assessments feed."""
    return merge_scores(assessments.where(F.col("score").isNotNull()).select(*SCORE_COLUMNS))


def normalise_attendance(attendance: DataFrame) -> DataFrame:
    """Attendance rows with the status in its canonical spelling (NULL when invalid)."""
    return attendance.withColumn("status", canonical_status("status"))


def attendance_rejects(attendance: DataFrame) -> DataFrame:
    """Raw attendance rows whose status is not one of the four, with a reason."""
    return (attendance.where(canonical_status("status").isNull())
            .dropDuplicates(["attendance_id"])
            .withColumn("reason", F.lit("invalid_status")))


def merge_attendance_state(rows: DataFrame) -> DataFrame:
    """Reduce attendance versions (valid canonical status) to one row per key.

    The winning version's ordering key is kept as ``latest_created_at`` and
    ``latest_id`` so that the output can be merged again with newer versions.
    """
    if "latest_id" not in rows.columns:
        rows = rows.withColumn("latest_created_at", F.col("created_at")).withColumn("latest_id", F.col("attendance_id"))
    latest = F.max(F.struct("latest_created_at", "latest_id", "class_id", "status", "remark", "recorded_by"))
    first = F.min(F.struct("created_at", "attendance_id"))
    return (rows.groupBy(*ATTENDANCE_KEY)
            .agg(latest.alias("_l"), first.alias("_f"))
            .select(F.col("_f.attendance_id").alias("attendance_id"), "student_id",
                    F.col("_l.class_id").alias("class_id"), "day", F.col("_l.status").alias("status"),
                    F.col("_l.remark").alias("remark"), F.col("_l.recorded_by").alias("recorded_by"),
                    F.col("_f.created_at").alias("created_at"),
                    F.col("_l.latest_created_at").alias("latest_created_at"), F.col("_l.latest_id").alias("latest_id")))


def merge_attendance(rows: DataFrame) -> DataFrame:
    """Reduce attendance versions to the current attendance rows (the attendance columns)."""
    return merge_attendance_state(rows).select(*ATTENDANCE_COLUMNS)


def current_attendance(attendance: DataFrame) -> DataFrame:
    """The current attendance table from the raw feed (invalid statuses dropped)."""
    rows = normalise_attendance(attendance.select(*ATTENDANCE_COLUMNS)).where(F.col("status").isNotNull())
    return merge_attendance(rows)
