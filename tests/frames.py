"""Small hand-built tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pantau.sources.schemas import SCHEMAS
from pantau.sources.tables import Tables

D = dt.date
TS = dt.datetime

ASPECTS = [
    (1, "Kognitif", "kognitif", "d", 25, True), (2, "Sosial", "sosial", "d", 25, True),
    (3, "Motorik", "motorik", "d", 20, True), (4, "Komunikasi", "komunikasi", "d", 20, True),
    (5, "Bina Diri", "bina_diri", "d", 10, True),
]


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def account(user_id, role, teacher_id=None, active=True, name=None, email=None, **kw) -> dict:
    return dict(user_id=user_id, name=name or f"user {user_id}", email=email or f"u{user_id}@school.test",
                role=role, active=active, teacher_id=teacher_id, **kw)


def student(student_id, class_id, active=True, name=None, **kw) -> dict:
    return dict(student_id=student_id, student_no=f"{student_id:010d}", name=name or f"student {student_id}",
                birth_date=D(2012, 1, 1), gender="L", class_id=class_id, active=active, **kw)


def score(aid, student_id, day, aspect_id, value, updated, teacher_id=1, created=None, note=None) -> dict:
    return dict(assessment_id=aid, student_id=student_id, teacher_id=teacher_id, day=day, aspect_id=aspect_id,
                score=value, note=note, created_at=created or updated, updated_at=updated)


def att(aid, student_id, day, status, created, class_id=10, recorded_by=3) -> dict:
    return dict(attendance_id=aid, student_id=student_id, class_id=class_id, day=day, status=status,
                recorded_by=recorded_by, created_at=created)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    frames = {"aspects": spark.createDataFrame(ASPECTS, SCHEMAS["aspects"])}
    for name, data in rows.items():
        frames[name] = frame(spark, name, data)
    for name in SCHEMAS:
        frames.setdefault(name, spark.createDataFrame([], SCHEMAS[name]))
    return Tables.from_frames(spark, frames)
