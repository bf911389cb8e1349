"""The daily submission path: nested submissions in, merged facts and alerts out.

A teacher submits one student's scores for a day (a list of aspects) or a
class's attendance for a day (a list of students). Submissions are flattened
to one row per item, validated, merged into the current tables by key (the
last submission of a key in a batch winning), and an attendance batch raises
the repeated-absence alerts it triggers, each (student, day) at most once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.operators.merge import keyed_merge
from pantau.plans.attendance import ALERT_BODY, ALERT_SUBJECT, alert_messages, latest_three
from pantau.functions.text import canonical_status
from pantau.operators.ids import assign_ids, max_id
from pantau.sources.tables import Tables

# Field layout of the nested submissions, as the forms send them.
SCORE_SUBMISSION = (
    "siswa_id BIGINT, tanggal STRING, aspek_list ARRAY<STRUCT<aspek_id: BIGINT, capaian: INT, catatan: STRING>>")
ATTENDANCE_SUBMISSION = (
    "kelas_id BIGINT, tanggal STRING, absensi_list ARRAY<STRUCT<siswa_id: BIGINT, status: STRING, keterangan: STRING>>")
SETTINGS_SUBMISSION = "settings ARRAY<STRUCT<kunci: STRING, nilai: STRING>>"

LAYOUTS = {"scores": (SCORE_SUBMISSION, ["siswa_id", "tanggal"], "aspek_list"),
           "attendance": (ATTENDANCE_SUBMISSION, ["kelas_id", "tanggal"], "absensi_list"),
           "settings": (SETTINGS_SUBMISSION, [], "settings")}


def flatten_submissions(subs: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """One row per item of each nested submission, with its header fields and list position.

    ``subs`` has ``submission_id``, ``actor_id`` and ``body`` (the JSON text).
    A submission missing a header field, with a day that is no date, or a score
    submission with an empty list, is rejected whole. Returns (items, rejected submissions).
    """
    schema, header, items = LAYOUTS[kind]
    parsed = subs.select("submission_id", "actor_id", F.from_json("body", schema).alias("s"))
    missing = F.lit(False)
    for h in header:
        missing = missing | F.col(f"s.{h}").isNull() | (F.trim(F.col(f"s.{h}").cast("string")) == "")
    empty = F.coalesce(F.size(F.col(f"s.{items}")), F.lit(-1)) <= (0 if kind == "scores" else -1)
    reason = (F.when(F.col("s").isNull(), F.lit("unreadable")).when(missing, F.lit("missing_field"))
              .when(empty, F.lit("empty_list")))
    if "tanggal" in header:
        day = F.col("s.tanggal")
        real = day.rlike(r"^\d{4}-\d{2}-\d{2}$") & day.try_cast("date").isNotNull()
        reason = F.coalesce(reason, F.when(~real, F.lit("invalid_date")))
    checked = parsed.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("submission_id", "actor_id", "reason")
    ok = checked.where(F.col("reason").isNull())
    rows = ok.select("submission_id", "actor_id", *[F.col(f"s.{h}").alias(h) for h in header],
                     F.posexplode(f"s.{items}").alias("position", "item"))
    return rows.select("submission_id", "actor_id", *header, "position", "item.*"), rejects


def _teacher_of(t: Tables) -> DataFrame:
    return (t.accounts.where(F.col("teacher_id").isNotNull())
            .select(F.col("user_id").alias("actor_id"), F.col("teacher_id").alias("actor_teacher_id")))


def _split(current: DataFrame, days: list | None) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``days`` and the others; all rows and None without ``days``."""
    if days is None:
        return current, None
    touched = F.col("day").isin(days) if days else F.lit(False)
    return current.where(touched), current.where(~touched)


def upsert_assessments(t: Tables, current: DataFrame, items: DataFrame, now,
                       days: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge flattened score items into the current score table.

    The actor needs a teacher profile; items with a NULL score are skipped and
    0 is a valid score. ``seq`` orders items (submission, then position). With
    ``days``, all days of the items, only these days are merged and returned.
    Returns (new current table, rejected items with a reason).
    """
    checked = items.join(_teacher_of(t), "actor_id", "left")
    rejects = checked.where(F.col("actor_teacher_id").isNull()).select(
        "submission_id", "position", F.lit("no_teacher_profile").alias("reason"))
    ok = checked.where(F.col("actor_teacher_id").isNotNull() & F.col("capaian").isNotNull()).select(
        F.struct("submission_id", "position").alias("seq"),
        F.col("siswa_id").alias("student_id"), F.col("tanggal").try_cast("date").alias("day"),
        F.col("aspek_id").alias("aspect_id"), F.col("actor_teacher_id").alias("teacher_id"),
        F.col("capaian").alias("score"), F.col("catatan").alias("note"))
    merged, _ = keyed_merge(_split(current, days)[0], ok, ["student_id", "day", "aspect_id"],
                            ["teacher_id", "score", "note"], "assessment_id", "created_at", now, ids_from=current)
    return merged, rejects


def upsert_attendance(t: Tables, current: DataFrame, items: DataFrame, now,
                      sent_alerts: DataFrame | None = None, days: list | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge flattened attendance items and raise the alerts the batch triggers.

    Statuses are matched ignoring case and spaces; other values are rejected.
    An alert is raised for a student whose three latest records are all Alpha
    after the merge, whose latest record came from this batch as Alpha, and
    whose (student, day) is not in ``sent_alerts``. With ``days``, all days of
    the items, only these days are merged and returned.
    Returns (new current table, alerts, rejected items).
    """
    norm = items.withColumn("_status", canonical_status("status"))
    rejects = norm.where(F.col("_status").isNull()).select("submission_id", "position",
                                                           F.lit("invalid_status").alias("reason"))
    ok = norm.where(F.col("_status").isNotNull()).select(
        F.struct("submission_id", "position").alias("seq"),
        F.col("siswa_id").alias("student_id"), F.col("tanggal").try_cast("date").alias("day"),
        F.col("kelas_id").alias("class_id"), F.col("_status").alias("status"),
        F.col("keterangan").alias("remark"), F.col("actor_id").alias("recorded_by"))
    part, others = _split(current, days)
    merged, stored = keyed_merge(part, ok, ["student_id", "day"], ["class_id", "status", "remark", "recorded_by"],
                                 "attendance_id", "created_at", now, ids_from=current)
    records = [df.select("student_id", "day", "status", "recorded_by") for df in (merged, others) if df is not None]
    fresh_alpha = stored.where(F.col("status") == "Alpha").select("student_id", "day")
    candidates = reduce(DataFrame.unionByName, records).join(stored.select("student_id").distinct(), "student_id", "left_semi")
    alerts = alert_messages(latest_three(candidates), t).join(fresh_alpha, ["student_id", "day"], "left_semi")
    if sent_alerts is not None:
        alerts = alerts.join(sent_alerts.select("student_id", "day"), ["student_id", "day"], "left_anti")
    return merged, alerts, rejects


def append_alert_messages(messages: DataFrame, alerts: DataFrame, now) -> DataFrame:
    """Messages with one new row per alert (new ids after the current maximum)."""
    new = assign_ids(alerts.withColumn("seq", F.col("student_id")), "seq", "message_id", max_id(messages, "message_id"))
    rows = new.select("message_id", "sender_id", "recipient_id", "student_id", "subject", "body",
                      F.lit(False).alias("is_read"), F.lit(None).cast("timestamp_ntz").alias("read_at"),
                      F.lit(now).cast("timestamp_ntz").alias("created_at"))
    return messages.unionByName(rows)


__all__ = ["flatten_submissions", "upsert_assessments", "upsert_attendance", "append_alert_messages",
           "ALERT_SUBJECT", "ALERT_BODY"]
