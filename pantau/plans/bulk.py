"""Bulk changes carried out: each function applies a batch of submissions and publishes what it changed.

The new tables, the refused submissions and the audit rows form one version
under the shared folder for intermediate tables, so readers see all of a batch
or none of it. The input is never changed. What became of each submission is returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_NOW
from pantau.functions.text import blank_to_null
from pantau.operators.ids import assign_ids, max_id
from pantau.plans import activity, attendance, changes
from pantau.plans.edits import with_audit_rows
from pantau.plans.job import job
from pantau.session import require_checkpoint_dir
from pantau.sources.sinks import publish_under_checkpoints
from pantau.sources.tables import Tables


# ---------------------------------------------------------------- people and classes

def create_students(t: Tables, submissions: DataFrame, now) -> DataFrame:
    """Add the students of the accepted submissions; one row per submission."""
    students, refused, audit = changes.apply_student_submissions(t, submissions, now)
    publish_under_checkpoints(t.spark, {"students": students, "refused_students": refused, "activity_log": with_audit_rows(t, audit, now)})
    return changes.student_submissions(t.students, submissions)


def create_accounts(t: Tables, submissions: DataFrame, now) -> DataFrame:
    """Add the accounts of the accepted submissions, with profiles for teachers; one row per submission."""
    accounts, refused, audit = changes.apply_account_submissions(t, submissions, now)
    publish_under_checkpoints(t.spark, {"accounts": accounts, "refused_accounts": refused, "activity_log": with_audit_rows(t, audit, now)})
    return changes.account_submissions(t.accounts, submissions).select(
        "seq", "accepted", "reason", "email", "role", "has_profile", "specialty")


def log_creations(t: Tables, students: DataFrame, accounts: DataFrame, now, actor: int = 1) -> DataFrame:
    """Append an audit row for each accepted creation of a student or an account, and return these rows."""
    audit = changes.audit_rows(changes.student_submissions(t.students, students), changes.account_submissions(t.accounts, accounts), actor)
    publish_under_checkpoints(t.spark, {"activity_log": with_audit_rows(t, audit, now)})
    return audit


def set_guardians(t: Tables, assignments: DataFrame, now) -> DataFrame:
    """Give students new primary guardians; one row per assignment."""
    links, refused = changes.apply_guardian_assignments(t, assignments, now)
    publish_under_checkpoints(t.spark, {"guardianships": links, "refused_guardians": refused})
    return changes.guardian_assignments(t, assignments)


def change_classes(t: Tables, creations: DataFrame, homerooms: DataFrame) -> DataFrame:
    """Add classes and set homeroom teachers; one row per class with its homeroom teacher."""
    classes, assignments = changes.apply_class_changes(t.school_classes, t.class_teachers, creations, homerooms)
    publish_under_checkpoints(t.spark, {"school_classes": classes, "class_teachers": assignments})
    return changes.class_homerooms(classes, assignments)


def assign_teachers(t: Tables, assignments: DataFrame) -> DataFrame:
    """Assign teachers to classes and remove them from others; one row per remaining pair.

    A pair that was there before keeps its id.
    """
    merged = changes.merge_assignments(t.class_teachers, assignments)
    pair = ["class_id", "teacher_id"]
    ids = t.class_teachers.groupBy(*pair).agg(F.min("id").alias("id"))
    new = assign_ids(merged.join(ids, pair, "left_anti").withColumn("pair", F.struct(*pair)), "pair", "id", max_id(t.class_teachers, "id"))
    publish_under_checkpoints(t.spark, {"class_teachers": merged.join(ids, pair).unionByName(new.drop("pair"))})
    return merged


@job
def record_logins(t: Tables) -> DataFrame:
    """Store when and from where each account last logged in, by the activity log; one row per account with logins."""
    publish_under_checkpoints(t.spark, {"accounts": activity.accounts_with_logins(t)})
    return activity.apply_logins.frame(t)


@job
def ingest_attendance(t: Tables, now=DEFAULT_NOW) -> DataFrame:
    """Store the attendance feed merged, with the absence alerts that it raises as messages; the alerts."""
    attendance.write_attendance_with_alerts(t, os.path.join(require_checkpoint_dir(t.spark), "published"), now)
    return attendance.attendance_ingest_with_alerts.frame(t)


# ---------------------------------------------------------------- plans, messages and reports

def create_plans(t: Tables, submissions: DataFrame, now) -> DataFrame:
    """Add the learning plans of the accepted submissions as drafts; the checked submissions."""
    plans, checked = changes.apply_plan_submissions(t, submissions, now)
    publish_under_checkpoints(t.spark, {"plans": plans})
    return checked


def send_messages(t: Tables, requests: DataFrame, now) -> DataFrame:
    """Send the messages that pass the rules; one row per request."""
    messages, refused = changes.apply_message_requests(t, requests, now)
    publish_under_checkpoints(t.spark, {"messages": messages, "refused_messages": refused})
    return changes.message_requests(t, requests)


def mark_messages_read(t: Tables, requests: DataFrame, now) -> DataFrame:
    """Mark whole conversations read; the messages after it."""
    messages = changes.mark_threads_read(t.messages, requests, now)
    publish_under_checkpoints(t.spark, {"messages": messages})
    return messages


def publish_announcements(t: Tables, requests: DataFrame, now) -> DataFrame:
    """Add the announcements that pass the rules; one row per request."""
    announcements, refused = changes.apply_announcement_requests(t, requests, now)
    publish_under_checkpoints(t.spark, {"announcements": announcements, "refused_announcements": refused})
    return changes.announcement_requests(t, requests)


def record_receipts(t: Tables, existing: DataFrame, receipts: DataFrame) -> DataFrame:
    """Store who has read which announcement, each with the first time; all receipts after it."""
    merged = changes.insert_receipts_if_absent(existing, receipts)
    publish_under_checkpoints(t.spark, {"announcement_reads": merged})
    return merged


def register_reports(t: Tables, requests: DataFrame, now, actor: int = 1) -> DataFrame:
    """Add report records with the counts of the day, and an audit row for each; one row per request."""
    checked = changes.report_requests(t, requests)
    author, at = F.lit(actor).cast("long"), F.lit(now).cast("timestamp_ntz")
    new = assign_ids(checked.withColumn("order", F.struct("kind", "period", "class_id")), "order", "report_id", max_id(t.reports, "report_id"))
    reports = new.select("report_id", "title", "kind", "period", "class_id", author.alias("created_by"), F.lit(None).cast("string").alias("file_path"),
                         F.col("student_count").cast("int"), F.col("class_count").cast("int"), "status", at.alias("created_at"))
    audit = new.select(F.col("report_id").alias("seq"), author.alias("user_id"), F.lit("Generate Laporan").alias("action"), F.col("title").alias("detail"))
    publish_under_checkpoints(t.spark, {"reports": t.reports.unionByName(reports), "activity_log": with_audit_rows(t, audit, now)})
    return checked


# ---------------------------------------------------------------- settings, aspects and events

def catalog_tables(t: Tables, settings: DataFrame, aspects: DataFrame, events: DataFrame, now) -> dict[str, DataFrame]:
    """The tables ``settings``, ``aspects`` and ``calendar`` after changes to them.

    ``settings`` (seq, key, value): the last value of a key counts; an unknown
    key is added. ``aspects`` (seq, aspect_id, weight, description): NULL keeps
    what is stored. ``events`` (seq and columns of ``calendar``) are added; without a kind they are 'Lainnya'.
    """
    at = F.lit(now).cast("timestamp_ntz")
    last = settings.where("key is not null").groupBy("key").agg(F.max_by(F.struct("value"), "seq").alias("_new"))
    stored = t.settings.join(last, "key", "left")
    changed = F.col("_new").isNotNull()
    stored = stored.withColumn("value", F.when(changed, F.col("_new.value")).otherwise(F.col("value"))).withColumn(
        "updated_at", F.when(changed, at).otherwise(F.col("updated_at"))).select(*t.settings.columns)
    added = assign_ids(last.join(t.settings, "key", "left_anti"), "key", "setting_id", max_id(t.settings, "setting_id")).select(
        "setting_id", "key", "_new.value", F.lit(None).cast("string").alias("description"), at.alias("updated_at"))
    planned = assign_ids(events, "seq", "event_id", max_id(t.calendar, "event_id")).drop("seq").withColumn(
        "kind", F.coalesce(blank_to_null("kind"), F.lit("Lainnya"))).withColumn("created_at", at)
    return {"settings": stored.unionByName(added), "aspects": changes.update_aspects(t.aspects, aspects),
            "calendar": t.calendar.unionByName(planned, allowMissingColumns=True)}


def update_catalog(t: Tables, settings: DataFrame, aspects: DataFrame, events: DataFrame, now=DEFAULT_NOW, actor: int = 1) -> DataFrame:
    """Apply changes of settings, aspects and events together; the number of rows in each table after it, and of changes to it."""
    tables = catalog_tables(t, settings, aspects, events, now)
    n = F.count(F.lit(1))
    audit = settings.agg(n.alias("seq")).where("seq > 0").select(
        "seq", F.lit(actor).cast("long").alias("user_id"), F.lit("Update Pengaturan").alias("action"),
        F.concat(F.col("seq").cast("string"), F.lit(" pengaturan diperbarui")).alias("detail"))
    publish_under_checkpoints(t.spark, {**tables, "activity_log": with_audit_rows(t, audit, now)})
    given = {"settings": settings, "aspects": aspects, "calendar": events}
    counts = [tables[name].agg(F.lit(name).alias("table"), n.alias("rows")).withColumn("changes", given[name].select(n).scalar()) for name in tables]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
