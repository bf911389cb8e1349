"""Waiting daily forms applied to the current scores and attendance, with the absence alerts that they raise.

An alert is the difference between two states: a student and day is alerted if
the three latest records are unexcused after the forms, and were not before. So
no log of sent alerts is needed, and forms that are applied again raise nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_NOW
from pantau.functions.text import canonical_status
from pantau.operators import facts
from pantau.operators.merge import keyed_merge
from pantau.plans.attendance import alert_messages, latest_three
from pantau.plans.job import job
from pantau.plans.submissions import append_alert_messages
from pantau.sources.sinks import publish_under_checkpoints
from pantau.sources.tables import Tables


def _flag(ids: DataFrame, column: str, flag: str) -> DataFrame:
    """One row per id, as ``column``, with a true ``flag``."""
    return ids.select(F.col(ids.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))


def checked_forms(t: Tables) -> DataFrame:
    """Each daily form with its day as a date, the submitting account's teacher, and the reason if it is refused."""
    actors = t.accounts.where("active").select(F.col("user_id").alias("actor_id"), F.col("role").alias("_role"), "teacher_id")
    forms = t.changes.where("kind in ('absensi', 'perkembangan')").select(
        "change_id", "kind", "actor_id", "day", "class_id", "student_id", "attendance_list", "score_list")
    forms = forms.join(actors, "actor_id", "left").withColumn("_day", F.when(F.col("day").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("day").try_cast("date")))
    scores = F.col("kind") == "perkembangan"
    allowed = F.when(scores, F.col("teacher_id").isNotNull()).otherwise(F.coalesce(F.col("_role").isin("guru", "admin"), F.lit(False)))
    complete = F.when(scores, F.col("student_id").isNotNull() & (F.coalesce(F.size("score_list"), F.lit(0)) > 0)).otherwise(
        F.col("class_id").isNotNull() & F.col("attendance_list").isNotNull())
    reason = F.when(F.col("_day").isNull(), "invalid_date").when(~allowed, "not_allowed").when(~complete, "missing_field")
    return forms.withColumn("reason", reason).withColumn("day", F.col("_day")).drop("_day", "_role")


def attendance_items(t: Tables, forms: DataFrame) -> DataFrame:
    """One row per student of the accepted attendance forms, with the reason if the item is refused."""
    items = forms.where("kind = 'absensi' and reason is null").select(
        "change_id", "actor_id", "day", "class_id", F.posexplode("attendance_list").alias("position", "item"))
    items = items.select("change_id", "position", F.col("actor_id").alias("recorded_by"), "day", "class_id", "item.student_id",
                         canonical_status("item.status").alias("status"), "item.remark")
    items = (items.join(_flag(t.school_classes.select("class_id"), "class_id", "_class"), "class_id", "left")
             .join(_flag(t.students.select("student_id"), "student_id", "_student"), "student_id", "left"))
    reason = F.when(F.col("_class").isNull(), "unknown_class").when(F.col("_student").isNull(), "unknown_student").when(
        F.col("status").isNull(), "invalid_status")
    return items.withColumn("reason", reason).drop("_class", "_student")


def score_items(t: Tables, forms: DataFrame) -> DataFrame:
    """One row per given score of the accepted score forms, with the reason if the item is refused. NULL scores are skipped."""
    items = forms.where("kind = 'perkembangan' and reason is null").select(
        "change_id", "teacher_id", "day", "student_id", F.posexplode("score_list").alias("position", "item")).where("item.score is not null")
    items = items.select("change_id", "position", "teacher_id", "day", "student_id", "item.aspect_id", "item.score", "item.note")
    items = (items.join(_flag(t.students.select("student_id"), "student_id", "_student"), "student_id", "left")
             .join(_flag(t.aspects.select("aspect_id"), "aspect_id", "_aspect"), "aspect_id", "left"))
    reason = F.when(F.col("_student").isNull(), "unknown_student").when(F.col("_aspect").isNull(), "unknown_aspect")
    return items.withColumn("reason", reason).drop("_student", "_aspect")


def new_alerts(t: Tables, before: DataFrame, after: DataFrame, absent: DataFrame) -> DataFrame:
    """Alerts of the students in ``absent`` that hold for the attendance ``after`` a change, and did not ``before`` it."""
    absent = absent.select("student_id").distinct()
    state = lambda records: alert_messages(latest_three(records.join(absent, "student_id", "left_semi")), t)
    return state(after).join(state(before).select("student_id", "day"), ["student_id", "day"], "left_anti")


@job
def submission_ingest(t: Tables, now=DEFAULT_NOW) -> DataFrame:
    """Apply all waiting daily forms, in order, and return the absence alerts that they raise.

    Publishes together the merged scores and attendance, the messages with the
    alerts, and what was refused: whole forms (without a position) and single items.
    """
    forms = checked_forms(t).checkpoint()
    attended, scored = attendance_items(t, forms).checkpoint(), score_items(t, forms).checkpoint()
    ordered = lambda items: items.where("reason is null").withColumn("seq", F.struct("change_id", "position"))
    before = facts.attendance(t)
    attendance, _ = keyed_merge(before, ordered(attended), ["student_id", "day"], ["class_id", "status", "remark", "recorded_by"],
                                "attendance_id", "created_at", now)
    scores, _ = keyed_merge(facts.full_scores(t), ordered(scored), ["student_id", "day", "aspect_id"], ["teacher_id", "score", "note"],
                            "assessment_id", "created_at", now)
    alerts = new_alerts(t, before, attendance, attended.where("reason is null and status = 'Alpha'")).checkpoint()
    refused = forms.select("change_id", F.lit(None).cast("int").alias("position"), "reason")
    for items in (attended, scored):
        refused = refused.unionByName(items.select("change_id", "position", "reason"))
    publish_under_checkpoints(
        t.spark, {"attendance": attendance, "assessments": scores, "messages": append_alert_messages(t.messages, alerts, now),
                  "refused_forms": refused.where("reason is not null")}, {"attendance": "day", "assessments": "day"})
    return alerts
