"""Who may see whom: laws of the visibility pairs and the scoped recap."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantau import load_tables
from pantau.plans import access, progress
from tests.frames import account, student, tables


def test_scoping_fails_closed(spark):
    t = tables(spark,
               accounts=[account(1, "admin"), account(2, "kepsek", active=False), account(3, "guru", teacher_id=5),
                         account(4, "guru"), account(6, "wali"), account(7, "guru", teacher_id=6)],
               class_teachers=[dict(id=1, class_id=10, teacher_id=5, homeroom=True)],
               students=[student(1, 10), student(2, 11), student(3, None)],
               guardianships=[dict(link_id=1, student_id=3, user_id=6, is_primary=True),
                              dict(link_id=2, student_id=3, user_id=6, is_primary=True)])
    pairs = sorted((r.viewer_id, r.student_id) for r in access.student_visibility(t).collect())
    # Admin sees all; the inactive principal, the teacher without profile and the unassigned teacher see nothing.
    assert pairs == [(1, 1), (1, 2), (1, 3), (3, 1), (6, 3)]


def test_scoped_recap_is_recap_filtered(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    recap = progress.student_recap(t)
    scoped = access.student_recap_scoped(t)
    vis = access.student_visibility(t)
    expected = vis.join(recap, "student_id").select(scoped.columns)
    assert scoped.exceptAll(expected).count() == 0 and expected.exceptAll(scoped).count() == 0
    inactive = t.accounts.where(~F.col("active")).select(F.col("user_id").alias("viewer_id"))
    assert scoped.join(inactive, "viewer_id", "left_semi").count() == 0
