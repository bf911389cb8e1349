"""Cascading deletes of students, classes and accounts.

A purge takes a DataFrame of ids and returns the new version of every
affected table plus a summary of removed and cleared rows per table. Child
rows are removed with anti-joins and references that the schema sets to NULL
are cleared with a left join, in dependency order. Nothing is written over
the input: :func:`published` writes the new tables as one version. The summary
covers the school's own tables; reports and calendar events follow silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_NOW
from pantau.plans.edits import with_audit_rows
from pantau.sources.sinks import publish_under_checkpoints
from pantau.sources.tables import Tables


class SelfDeletion(ValueError):
    """An account may not delete itself."""


def _ids(ids: DataFrame, name: str) -> DataFrame:
    return ids.select(F.col(ids.columns[0]).cast("long").alias(name)).where(F.col(name).isNotNull()).distinct()


def _remove(df: DataFrame, col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, removed rows) of ``df`` by membership of ``col`` in ``ids``."""
    key = ids.select(F.col(ids.columns[0]).alias(col))
    return (df.join(key, col, "left_anti").select(*df.columns),
            df.join(key, col, "left_semi").select(*df.columns))


def _clear(df: DataFrame, col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with ``col`` set NULL where it is in ``ids``, the rows that changed)."""
    key = ids.select(F.col(ids.columns[0]).alias("_hit_id")).withColumn("_hit", F.lit(True))
    j = df.join(key, df[col] == key["_hit_id"], "left")
    out = j.select(*[F.when(F.col("_hit"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                     if c == col else F.col(c) for c in df.columns])
    return out, df.join(key.withColumnRenamed("_hit_id", col), col, "left_semi").select(*df.columns)


def summary(spark, counts: list[tuple[str, DataFrame | None, DataFrame | None]]) -> DataFrame:
    """One row per table with removed and cleared row counts (0 where none)."""
    rows = []
    for table, removed, cleared in counts:
        r = removed.select(F.count(F.lit(1))).scalar() if removed is not None else F.lit(0)
        c = cleared.select(F.count(F.lit(1))).scalar() if cleared is not None else F.lit(0)
        rows.append(spark.range(1).select(F.lit(table).alias("table"), r.cast("long").alias("removed"),
                                          c.cast("long").alias("cleared")))
    return reduce(DataFrame.unionByName, rows)


def published(purge: tuple[dict[str, DataFrame], DataFrame]) -> DataFrame:
    """Publish the new tables of a purge together, and return its summary."""
    tables, report = purge
    publish_under_checkpoints(report.sparkSession, tables)
    return report


def purge_students(t: Tables, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove students with their links, scores, attendance and plans; clear them on messages."""
    sid = _ids(ids, "student_id")
    students, st_rm = _remove(t.students, "student_id", sid)
    links, ln_rm = _remove(t.guardianships, "student_id", sid)
    scores, sc_rm = _remove(t.assessments, "student_id", sid)
    att, at_rm = _remove(t.attendance, "student_id", sid)
    plans, pl_rm = _remove(t.plans, "student_id", sid)
    messages, ms_cl = _clear(t.messages, "student_id", sid)
    tables = {"students": students, "guardianships": links, "assessments": scores, "attendance": att,
              "plans": plans, "messages": messages}
    report = summary(t.spark, [("students", st_rm, None), ("guardianships", ln_rm, None),
                               ("assessments", sc_rm, None), ("attendance", at_rm, None), ("plans", pl_rm, None),
                               ("messages", None, ms_cl)])
    return tables, report


def purge_classes(t: Tables, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove classes with their attendance and assignments; clear them on students, announcements and reports."""
    cid = _ids(ids, "class_id")
    classes, cl_rm = _remove(t.school_classes, "class_id", cid)
    att, at_rm = _remove(t.attendance, "class_id", cid)
    assign, as_rm = _remove(t.class_teachers, "class_id", cid)
    students, st_cl = _clear(t.students, "class_id", cid)
    ann, an_cl = _clear(t.announcements, "class_id", cid)
    reports, _ = _clear(t.reports, "class_id", cid)
    tables = {"school_classes": classes, "attendance": att, "class_teachers": assign, "students": students,
              "announcements": ann, "reports": reports}
    report = summary(t.spark, [("school_classes", cl_rm, None), ("attendance", at_rm, None),
                               ("class_teachers", as_rm, None), ("students", None, st_cl),
                               ("announcements", None, an_cl)])
    return tables, report


def purge_users(t: Tables, ids: DataFrame, actor_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove accounts with their teacher profile and dependent rows; clear recorder and audit user.

    The reports and calendar events that they created go too.
    Raises :class:`SelfDeletion` when the actor is in the purge set.
    """
    uid = _ids(ids, "user_id")
    if uid.where(F.col("user_id") == F.lit(int(actor_id))).limit(1).count():
        raise SelfDeletion(f"account {actor_id} cannot delete itself")
    tid = (t.accounts.join(uid, "user_id", "left_semi").where(F.col("teacher_id").isNotNull())
           .select("teacher_id").distinct())
    accounts, ac_rm = _remove(t.accounts, "user_id", uid)
    scores, sc_rm = _remove(t.assessments, "teacher_id", tid)
    plans, pl_rm = _remove(t.plans, "teacher_id", tid)
    assign, as_rm = _remove(t.class_teachers, "teacher_id", tid)
    links, ln_rm = _remove(t.guardianships, "user_id", uid)
    m1, m1_rm = _remove(t.messages, "sender_id", uid)
    messages, m2_rm = _remove(m1, "recipient_id", uid)
    ann, an_rm = _remove(t.announcements, "sender_id", uid)
    # Receipts by purged readers are dropped from the remaining announcements.
    readers = uid.select(F.col("user_id").alias("_reader")).withColumn("_gone", F.lit(True))
    exploded = ann.select("announcement_id", F.explode("reads").alias("_r"))
    gone_reads = exploded.join(readers, F.col("_r.user_id") == F.col("_reader"), "left_semi")
    kept_reads = (exploded.join(readers, F.col("_r.user_id") == F.col("_reader"), "left_anti")
                  .groupBy("announcement_id").agg(F.collect_list("_r").alias("_kept")))
    ann = (ann.join(kept_reads, "announcement_id", "left")
           .withColumn("reads", F.coalesce(F.col("_kept"), F.array().cast(t.announcements.schema["reads"].dataType)))
           .drop("_kept").select(*t.announcements.columns))
    att, at_cl = _clear(t.attendance, "recorded_by", uid)
    log, lg_cl = _clear(t.activity_log, "user_id", uid)
    reports, _ = _remove(t.reports, "created_by", uid)
    events, _ = _remove(t.calendar, "created_by", uid)
    tables = {"accounts": accounts, "assessments": scores, "plans": plans, "class_teachers": assign,
              "guardianships": links, "messages": messages, "announcements": ann, "attendance": att,
              "activity_log": log, "reports": reports, "calendar": events}
    report = summary(t.spark, [("accounts", ac_rm, None), ("assessments", sc_rm, None), ("plans", pl_rm, None),
                               ("class_teachers", as_rm, None), ("guardianships", ln_rm, None),
                               ("messages", m1_rm.unionByName(m2_rm), None), ("announcements", an_rm, None),
                               ("announcement_reads", gone_reads, None), ("attendance", None, at_cl),
                               ("activity_log", None, lg_cl)])
    return tables, report


def delete_rows(t: Tables, requests: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Delete reports and calendar events by id; one row per request with ``deleted`` and ``reason``.

    ``requests`` has seq, actor_id, table ('reports' or 'calendar') and row_id.
    A report that isn't there, or that an earlier request deleted, is refused; such an
    event is ignored. The new tables and an audit row for each deleted report are published together.
    """
    stored = t.reports.select(F.lit("reports").alias("table"), F.col("report_id").alias("row_id")).unionByName(
        t.calendar.select(F.lit("calendar").alias("table"), F.col("event_id").alias("row_id"))).distinct()
    first = requests.groupBy("table", "row_id").agg(F.min("seq").alias("seq"))
    hits = first.join(stored, ["table", "row_id"], "left_semi").select("seq", F.lit(True).alias("deleted"))
    done = requests.join(hits, "seq", "left").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
    done = done.withColumn("reason", F.when(~F.col("deleted") & ~F.col("table").eqNullSafe(F.lit("calendar")),
                                            F.when(F.col("table") == "reports", "unknown_report").otherwise("unknown_table"))).checkpoint()
    gone = done.where("deleted")
    reports, _ = _remove(t.reports, "report_id", gone.where("table = 'reports'").select("row_id"))
    events, _ = _remove(t.calendar, "event_id", gone.where("table = 'calendar'").select("row_id"))
    audit = gone.where("table = 'reports'").select("seq", F.col("actor_id").alias("user_id"), F.lit("Hapus Laporan").alias("action"),
                                                   F.concat(F.lit("Laporan ID: "), F.col("row_id").cast("string")).alias("detail"))
    publish_under_checkpoints(t.spark, {"reports": reports, "calendar": events, "activity_log": with_audit_rows(t, audit, now)})
    return done.select("seq", "table", "row_id", "deleted", "reason")
