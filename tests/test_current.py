"""Last-write-wins merges of the raw fact feeds, and their replay laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantau.operators.current import (
    ATTENDANCE_COLUMNS, SCORE_COLUMNS, current_attendance, current_scores, merge_attendance_state, merge_score_state,
    normalise_attendance,
)
from tests.frames import D, TS, att, frame, score


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_version_wins_and_keeps_first_id(spark):
    feed = frame(spark, "assessments", [
        score(1, 7, D(2025, 3, 3), 1, 60, TS(2025, 3, 3, 8)),
        score(1, 7, D(2025, 3, 3), 1, 70, TS(2025, 3, 5, 8), created=TS(2025, 3, 3, 8)),
        score(2, 7, D(2025, 3, 3), 1, 90, TS(2025, 3, 5, 8)),              # same time, higher score wins
        score(3, 7, D(2025, 3, 3), 1, None, TS(2025, 3, 9, 8)),            # a skipped item never overwrites
        score(1, 7, D(2025, 3, 3), 1, 70, TS(2025, 3, 5, 8), created=TS(2025, 3, 3, 8)),  # exact repeat
    ])
    out = current_scores(feed)
    assert rows(out, "assessment_id", "score", "updated_at") == [(1, 90, TS(2025, 3, 5, 8))]


def test_attendance_status_normalised_and_invalid_dropped(spark):
    feed = frame(spark, "attendance", [
        att(10, 7, D(2025, 3, 3), "hadir ", TS(2025, 3, 3, 7)),
        att(11, 7, D(2025, 3, 3), "Alpha", TS(2025, 3, 4, 7)),
        att(12, 7, D(2025, 3, 3), "Terlambat", TS(2025, 3, 5, 7)),
        att(13, 8, D(2025, 3, 3), "SAKIT", TS(2025, 3, 3, 7)),
    ])
    out = current_attendance(feed)
    assert rows(out, "student_id", "attendance_id", "status") == [(7, 10, "Alpha"), (8, 13, "Sakit")]


def test_replaying_any_part_changes_nothing(spark, medium_dir):
    feed = spark.read.parquet(f"{medium_dir}/assessments.parquet")
    whole = current_scores(feed)
    part = feed.where(F.col("student_id") % 3 == 0)
    again = current_scores(feed.unionByName(part))
    assert whole.exceptAll(again).count() == 0 and again.exceptAll(whole).count() == 0
    # Merging a stored merge with the rest equals merging everything at once.
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    valid = F.col("score").isNotNull()
    first = merge_score_state(a.where(valid).select(*SCORE_COLUMNS))
    rest = merge_score_state(b.where(valid).select(*SCORE_COLUMNS))
    staged = merge_score_state(first.unionByName(rest)).select(*SCORE_COLUMNS)
    assert whole.exceptAll(staged).count() == 0 and staged.exceptAll(whole).count() == 0


def test_staged_attendance_merge_equals_whole(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/attendance.parquet")
    whole = current_attendance(feed)
    rows = normalise_attendance(feed.select(*ATTENDANCE_COLUMNS)).where(F.col("status").isNotNull())
    a, b = rows.randomSplit([0.3, 0.7], seed=3)
    staged = merge_attendance_state(merge_attendance_state(a).unionByName(merge_attendance_state(b)))
    staged = staged.select(*ATTENDANCE_COLUMNS)
    assert whole.exceptAll(staged).count() == 0 and staged.exceptAll(whole).count() == 0
