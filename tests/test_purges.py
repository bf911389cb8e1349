"""Cascading purges leave no reference to a purged row and publish all tables together."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pantau import load_tables
from pantau.plans import purges, quality
from pantau.sources.sinks import PUBLISHED_MARKER, publish_tables


def counts(report):
    return {r.table: (r.removed, r.cleared) for r in report.collect()}


def test_purge_students_leaves_no_reference(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    ids = t.students.where(~F.col("active")).select("student_id")
    tables, report = purges.purge_students(t, ids)
    gone = ids.withColumnRenamed("student_id", "sid")
    for name in ("students", "guardianships", "assessments", "attendance", "plans", "messages"):
        assert tables[name].join(gone, F.col("student_id") == F.col("sid"), "left_semi").count() == 0
    c = counts(report)
    assert c["assessments"][0] == t.assessments.join(ids, "student_id", "left_semi").count()
    assert c["messages"] == (0, t.messages.join(ids, "student_id", "left_semi").count())
    version = publish_tables(spark, tables, os.path.join(scratch_dir, "published"))
    assert os.path.exists(os.path.join(version, PUBLISHED_MARKER))
    after = load_tables(spark, version)
    assert after.students.count() == tables["students"].count()


def test_purge_classes_makes_announcements_school_wide(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    ids = t.school_classes.where(~F.col("active")).select("class_id")
    tables, report = purges.purge_classes(t, ids)
    after = t.replace(**tables)
    v = quality.violation_frames(after)
    fk = [p.where((F.col("rule") == "foreign_key") & F.col("column").isin("class_id")) for p in v]
    assert sum(p.count() for p in fk[-6:]) == 0
    c = counts(report)
    assert c["announcements"][1] == t.announcements.join(ids, "class_id", "left_semi").count()


def test_purge_users_rejects_self_deletion(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    with pytest.raises(purges.SelfDeletion):
        purges.purge_users(t, spark.createDataFrame([(1,)], "user_id long"), actor_id=1)


def test_purge_users_counts_receipts(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    ids = t.accounts.where(~F.col("active")).select("user_id")
    tables, report = purges.purge_users(t, ids, actor_id=1)
    c = counts(report)
    reads = tables["announcements"].select(F.explode("reads.user_id").alias("user_id"))
    assert reads.join(ids, "user_id", "left_semi").count() == 0
    assert tables["messages"].join(ids.withColumnRenamed("user_id", "sender_id"), "sender_id", "left_semi").count() == 0
    assert c["attendance"][1] == t.attendance.join(ids.withColumnRenamed("user_id", "recorded_by"), "recorded_by",
                                                   "left_semi").count()
