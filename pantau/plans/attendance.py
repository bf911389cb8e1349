"""Attendance reports, repeated-absence alerts and absence streaks.

All reports read the *current* attendance (one row per student and day, the
status normalised, last write winning).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period, month_key, month_period
from pantau.functions.rounding import percent_rounded
from pantau.operators import facts
from pantau.operators.current import attendance_rejects
from pantau.operators.lookups import active_students, kepsek_recipient
from pantau.operators.sequence import runs_within_key
from pantau.plans.job import job
from pantau.sources.tables import Tables, table_exists, table_path

STATUS_COLUMNS = ("hadir", "sakit", "izin", "alpha")

# Fixed texts of the message sent to the principal on three unexcused absences in a row.
ALERT_SUBJECT = "Alert: Siswa Alpha 3x Berturut"
ALERT_BODY = "%s telah absen tanpa keterangan 3 hari berturut-turut."


@job
def current_attendance(t: Tables) -> DataFrame:
    """The current attendance table: one row per student and day, last write winning."""
    return facts.attendance(t)


@job
def rejected_attendance(t: Tables) -> DataFrame:
    """Raw attendance rows whose status is not a known one, with the reason."""
    return attendance_rejects(t.attendance)


@job
def attendance_register(t: Tables) -> DataFrame:
    """Current records with student and recorder names, by the class written on each record."""
    names = t.students.select("student_id", F.col("name").alias("student_name"))
    recorders = t.accounts.select(F.col("user_id").alias("recorded_by"), F.col("name").alias("recorder_name"))
    return (facts.attendance(t).join(names, "student_id", "left").join(recorders, "recorded_by", "left")
            .select("attendance_id", "student_id", "student_name", "class_id", "day", "status", "remark",
                    "recorded_by", "recorder_name"))


@job
def attendance_summary(t: Tables, month: int | None = None, year: int | None = None) -> DataFrame:
    """Per student: totals, percent present to one place and the records newest first.

    ``month`` and ``year`` filter independently (a month number in any year, a
    year in any month). Students without records get 0 days and NULL counts.
    """
    period = None
    if month is not None or year is not None:
        period = Period(dt.date(int(year), 1, 1) if year is not None else None,
                        dt.date(int(year) + 1, 1, 1) if year is not None else None,
                        int(month) if month is not None else None)
    att = facts.attendance(t, period)
    agg = att.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("total_days"),
        *[F.count(F.when(F.col("status") == s.capitalize(), 1)).alias(s) for s in STATUS_COLUMNS],
        F.sort_array(F.collect_list(F.struct("day", "status", "remark")), asc=False).alias("records"))
    out = t.students.select("student_id").join(agg, "student_id", "left")
    empty = F.array().cast("array<struct<day:date,status:string,remark:string>>")
    return out.select("student_id", F.coalesce("total_days", F.lit(0)).cast("long").alias("total_days"),
                      *STATUS_COLUMNS, percent_rounded("hadir", "total_days", 1).alias("pct_present"),
                      F.coalesce("records", empty).alias("records"))


@job
def monthly_attendance(t: Tables, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per active student with a class: zero-filled status counts in one month."""
    counts = facts.status_counts(facts.statuses(t, month_period(month, year)))
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "name", "class_id")
    out = st.join(cls, "class_id", "left").join(counts, "student_id", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in STATUS_COLUMNS]
    return out.select("student_id", "name", "class_id", "class_name", *zero,
                      F.coalesce("records", F.lit(0)).cast("long").alias("total_days"))


def latest_three(att: DataFrame) -> DataFrame:
    """Per student with three or more records: whether the three latest (by day) are all Alpha.

    The top-3 filter on ``row_number`` is planned as a group limit, so each
    map task forwards at most three rows per student to the shuffle even when
    one student holds a large share of the rows.
    """
    w = Window.partitionBy("student_id").orderBy(F.col("day").desc())
    top = att.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
    return top.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == "Alpha", 1)).alias("alphas"),
        F.max_by(F.struct("day", "recorded_by"), F.col("day")).alias("_latest"))


def alert_messages(streaks: DataFrame, t: Tables) -> DataFrame:
    """Alert rows for students whose three latest records are all Alpha."""
    hit = streaks.where((F.col("n") == 3) & (F.col("alphas") == 3)).select(
        "student_id", F.col("_latest.day").alias("day"), F.col("_latest.recorded_by").alias("sender_id"))
    names = t.students.select("student_id", "name")
    # The lowest principal id, as a scalar subquery; without a principal no alert is raised.
    recipient = kepsek_recipient(t).scalar()
    return (hit.join(names, "student_id", "left").withColumn("recipient_id", recipient)
            .where(F.col("recipient_id").isNotNull())
            .select("student_id", "day", "sender_id", "recipient_id", F.lit(ALERT_SUBJECT).alias("subject"),
                    F.format_string(ALERT_BODY, F.col("name")).alias("body")))


@job
def absence_alerts(t: Tables) -> DataFrame:
    """Students whose three latest current records are all unexcused, with the message to the principal."""
    return alert_messages(latest_three(facts.attendance(t)), t)


@job
def attendance_ingest_with_alerts(t: Tables) -> DataFrame:
    """Alerts raised by applying the whole attendance feed as one submission.

    A student is alerted when the three latest current records are all Alpha
    and the latest was submitted as Alpha; in a single submission the latest
    current record is always part of it, so this equals the batch check.
    """
    return alert_messages(latest_three(facts.attendance(t)), t)


@job
def absence_streaks(t: Tables) -> DataFrame:
    """Per student: records, longest run of consecutive Alpha records, the run open at the latest record."""
    att = facts.statuses(t).select("student_id", "day", (F.col("status") == "Alpha").alias("a"))
    runs = runs_within_key(att, "student_id", "day", "a")
    return runs.select("student_id", F.col("rows").alias("records"), F.col("longest_run").alias("longest_alpha_run"),
                       F.col("open_run").alias("open_alpha_run"), F.col("last").alias("last_day"))


@job
def monthly_attendance_trend(t: Tables) -> DataFrame:
    """Per class on the record and calendar month: record counts, students and percent present."""
    att = facts.attendance(t).withColumn("month", month_key("day"))
    agg = att.groupBy("class_id", "month").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("student_id").alias("students"),
        *[F.count(F.when(F.col("status") == s.capitalize(), 1)).alias(s) for s in STATUS_COLUMNS])
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    return agg.join(cls, "class_id", "left").select(
        "class_id", "month", "class_name", "records", "students", *STATUS_COLUMNS,
        percent_rounded("hadir", "records", 1).alias("pct_present"))


def write_attendance_with_alerts(t: Tables, folder: str, now) -> tuple[str, DataFrame]:
    """Apply the attendance feed as one submission and publish the results together.

    Writes the merged attendance (partitioned by month) and the messages table
    with one alert message appended per alerted (student, day) under a new
    version folder of ``folder``, marked published last. Alerts in the log that such a
    version holds are not sent again when the version is the input. Returns the
    version folder and the rejected feed rows with their reason.
    """
    from pantau.plans.submissions import append_alert_messages
    from pantau.sources.sinks import publish_tables

    merged = facts.attendance(t)
    alerts = attendance_ingest_with_alerts.frame(t)
    log = alerts.select("student_id", "day")
    if t.folder and table_exists(t.spark, t.folder, "absence_alert_log"):
        sent = t.spark.read.parquet(table_path(t.folder, "absence_alert_log"))
        alerts = alerts.join(sent, ["student_id", "day"], "left_anti")
        log = log.unionByName(sent).distinct()
    messages = append_alert_messages(t.messages, alerts, now)
    version = publish_tables(t.spark, {"attendance": merged, "messages": messages,
                                       "absence_alert_log": log},
                             folder, fact_days={"attendance": "day"})
    return version, attendance_rejects(t.attendance)
