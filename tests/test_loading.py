"""Typed loading: schema checks, counts and persisted copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pantau import load_tables
from pantau.plans import quality
from pantau.sources.tables import SchemaMismatch, read_table


def test_schema_mismatch_fails(spark, small_dir, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    spark.read.parquet(f"{small_dir}/students.parquet").withColumn("class_id", F.col("class_id").cast("string")) \
        .write.parquet(f"{bad}/students.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "students")


def test_counts_law(spark, odd_dir):
    rows = quality.load_school_tables(spark, odd_dir).collect()
    assert len(rows) == 12
    assert all(r.distinct_row_count <= r.row_count for r in rows)
    by = {r.table: r for r in rows}
    assert by["aspects"].row_count == by["aspects"].distinct_row_count


def test_typed_copies_round_trip(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    out = os.path.join(scratch_dir, "copies")
    quality.write_typed_copies(t, out, drop_violations=True)
    assert os.path.isdir(os.path.join(out, "assessments.parquet"))
    assert any(p.startswith("month=") for p in os.listdir(os.path.join(out, "assessments.parquet")))
    copy = load_tables(spark, out)
    bad = quality.constraint_violations(t).where(F.col("table") == "students").select(
        F.col("row_id").alias("student_id")).distinct()
    assert copy.students.count() == t.students.join(bad, "student_id", "left_anti").count()
    assert copy.assessments.columns == t.assessments.columns


def test_violations_find_planted_faults(spark, small_dir):
    t = load_tables(spark, small_dir)
    # Made-up faulty rows appended for the test: an unknown aspect, a score above 100, a duplicate number.
    a = t.assessments.limit(1).withColumn("aspect_id", F.lit(99).cast("long")).withColumn("score", F.lit(120)) \
        .withColumn("assessment_id", F.lit(10 ** 9).cast("long"))
    s = t.students.limit(1).withColumn("student_id", F.lit(10 ** 9).cast("long"))
    bad = t.replace(assessments=t.assessments.unionByName(a), students=t.students.unionByName(s))
    v = {(r.table, r.rule, r.column) for r in quality.constraint_violations(bad).where(
        F.col("row_id") == 10 ** 9).collect()}
    assert ("assessments", "foreign_key", "aspect_id") in v
    assert ("assessments", "range", "score") in v
    assert ("students", "unique", "student_no") in v


def test_fact_and_recap_writers(spark, odd_dir, scratch_dir):
    from pantau.plans import attendance, progress

    t = load_tables(spark, odd_dir)
    cur, quarantine = progress.write_current_assessments(t, os.path.join(scratch_dir, "cur"),
                                                         os.path.join(scratch_dir, "quarantine"))
    assert spark.read.parquet(cur).count() <= progress.current_assessments(t).count()
    recap = progress.write_student_recap(t, os.path.join(scratch_dir, "recap"), os.path.join(scratch_dir, "json"))
    assert spark.read.parquet(recap).count() == progress.student_recap(t).count()
    nested = spark.read.json(os.path.join(scratch_dir, "json"))
    assert nested.select(F.sum(F.size("students"))).first()[0] == progress.student_recap(t).count()
    version, rejects = attendance.write_attendance_with_alerts(t, os.path.join(scratch_dir, "pub"), "2025-03-31")
    assert os.path.exists(os.path.join(version, "_PUBLISHED"))
    msgs = spark.read.parquet(os.path.join(version, "messages.parquet"))
    assert msgs.count() == t.messages.count() + attendance.absence_alerts(t).count()
    assert rejects.count() >= 0
