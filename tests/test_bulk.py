"""Bulk changes are published whole: new tables, refusals and audit rows in one version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pantau import load_tables
from pantau.plans import bulk, edits, purges
from tests.frames import D, account, student, tables

NOW = dt.datetime(2025, 3, 31, 12)


@pytest.fixture()
def published(monkeypatch):
    """The folders of the versions that the test publishes."""
    folders = []
    for module in (bulk, edits, purges):
        publish = module.publish_under_checkpoints
        monkeypatch.setattr(module, "publish_under_checkpoints",
                            lambda *a, publish=publish: folders.append(publish(*a)) or folders[-1])
    return folders


def test_created_students_are_stored_with_refusals_and_audit_rows(spark, published):
    t = tables(spark, students=[student(5, 10)], activity_log=[dict(id=8, user_id=1, action="Login")])
    # Made-up forms for the test.
    forms = spark.createDataFrame([(1, "77", "Ani", "2012-05-01", "P"), (2, "77", "Budi", "2012-05-02", "L"), (3, "78", "Cici", "2012-05-02", "P")],
                                  "seq long, student_no string, name string, birth_date string, gender string")
    forms = forms.select("*", *[F.lit("").alias(c) for c in ("address", "special_need", "class_id", "entry_year")])
    assert [r.accepted for r in bulk.create_students(t, forms, NOW).orderBy("seq").collect()] == [True, False, True]
    new = load_tables(spark, published[0])
    assert [(r.student_id, r.name) for r in new.students.orderBy("student_id").collect()] == [(5, "student 5"), (6, "Ani"), (7, "Cici")]
    assert [(r.id, r.action, r.detail) for r in new.activity_log.where("id > 8").orderBy("id").collect()] == [
        (9, "Buat Siswa", "Siswa baru: Ani"), (10, "Buat Siswa", "Siswa baru: Cici")]
    assert [tuple(r) for r in spark.read.parquet(f"{published[0]}/refused_students.parquet").collect()] == [(2, "duplicate_student_no")]


def test_assignments_keep_their_ids(spark, published):
    t = tables(spark, class_teachers=[dict(id=3, class_id=1, teacher_id=1, homeroom=True), dict(id=4, class_id=1, teacher_id=2, homeroom=False)])
    changes = spark.createDataFrame([(1, "remove", 1, 2, None), (2, "assign", 2, 2, True), (3, "assign", 1, 1, False)],
                                    "seq long, op string, class_id long, teacher_id long, homeroom boolean")
    bulk.assign_teachers(t, changes)
    new = load_tables(spark, published[0]).class_teachers
    assert sorted(tuple(r) for r in new.collect()) == [(3, 1, 1, False), (5, 2, 2, True)]


def test_registered_reports_are_logged(spark, published):
    t = tables(spark, students=[student(1, 10), student(2, 10), student(3, 11)], school_classes=[dict(class_id=10, name="A", active=True)],
               reports=[dict(report_id=4, title="x", kind="Kelas", period="2025-01", created_by=1)])
    bulk.register_reports(t, spark.createDataFrame([("Kelas", "2025-03", 10), ("Bulanan", "2025-03", None)], "kind string, period string, class_id long"), NOW)
    new = load_tables(spark, published[0])
    assert {(r.title, r.student_count, r.class_count) for r in new.reports.where("report_id > 4").collect()} == {
        ("Laporan Kelas 2025-03 - A", 2, 1), ("Laporan Bulanan 2025-03", 3, 2)}
    assert {r.detail for r in new.activity_log.collect()} == {"Laporan Kelas 2025-03 - A", "Laporan Bulanan 2025-03"}


def test_catalog_changes_reach_three_tables(spark, published):
    t = tables(spark, settings=[dict(setting_id=1, key="school", value="a", description="d"), dict(setting_id=2, key="year", value="2024")],
               calendar=[dict(event_id=9, title="old", day=D(2025, 1, 1), kind="Konsultasi")])
    settings = spark.createDataFrame([(1, "school", "b"), (2, "school", None), (3, "city", "x"), (4, "city", "y")], "seq long, key string, value string")
    aspects = spark.createDataFrame([(1, 2, 30, None), (2, 2, None, "new")], "seq long, aspect_id long, weight int, description string")
    events = spark.createDataFrame([(1, "Rapat", D(2025, 4, 1), ""), (2, "Rapor", D(2025, 6, 1), "Pembagian Rapor")], "seq long, title string, day date, kind string")
    bulk.update_catalog(t, settings, aspects, events, NOW)
    new = load_tables(spark, published[0])
    assert sorted((r.setting_id, r.key, r.value, r.description) for r in new.settings.collect()) == [
        (1, "school", None, "d"), (2, "year", "2024", None), (3, "city", "y", None)]
    assert [(r.weight, r.description) for r in new.aspects.where("aspect_id = 2").collect()] == [(30, "new")]
    assert sorted((r.event_id, r.title, r.kind) for r in new.calendar.collect()) == [
        (9, "old", "Konsultasi"), (10, "Rapat", "Lainnya"), (11, "Rapor", "Pembagian Rapor")]
    assert [r.detail for r in new.activity_log.collect()] == ["4 pengaturan diperbarui"]


def test_deleted_reports_and_events(spark, published):
    t = tables(spark, reports=[dict(report_id=i, title="x", kind="Kelas", period="p", created_by=1) for i in (1, 2)],
               calendar=[dict(event_id=i, title="x", day=D(2025, 1, 1)) for i in (1, 2)])
    asked = [(1, 1, "reports", 1), (2, 1, "reports", 1), (3, 1, "calendar", 2), (4, 1, "calendar", 7), (5, 1, "reports", None), (6, 1, "students", 1)]
    out = purges.delete_rows(t, spark.createDataFrame(asked, "seq long, actor_id long, table string, row_id long"), NOW)
    assert [(r.deleted, r.reason) for r in out.orderBy("seq").collect()] == [
        (True, None), (False, "unknown_report"), (True, None), (False, None), (False, "unknown_report"), (False, "unknown_table")]
    new = load_tables(spark, published[0])
    assert ([r.report_id for r in new.reports.collect()], [r.event_id for r in new.calendar.collect()]) == ([2], [1])
    assert [(r.action, r.detail) for r in new.activity_log.collect()] == [("Hapus Laporan", "Laporan ID: 1")]


def test_purged_accounts_and_classes_leave_no_reports_or_events(spark, published):
    t = tables(spark, accounts=[account(1, "admin"), account(2, "guru", 5)], school_classes=[dict(class_id=10), dict(class_id=11)],
               reports=[dict(report_id=1, class_id=10, created_by=1), dict(report_id=2, class_id=11, created_by=2)],
               calendar=[dict(event_id=1, created_by=2), dict(event_id=2, created_by=None)])
    purges.published(purges.purge_users(t, spark.createDataFrame([(2,)], "user_id long"), actor_id=1))
    purges.published(purges.purge_classes(t, spark.createDataFrame([(10,)], "class_id long")))
    users, classes = (load_tables(spark, folder) for folder in published)
    assert ([r.report_id for r in users.reports.collect()], [r.event_id for r in users.calendar.collect()]) == ([1], [2])
    assert sorted((r.report_id, r.class_id) for r in classes.reports.collect()) == [(1, None), (2, 11)]


def test_plan_edits_like_a_replay(spark, medium_dir, published):
    t = load_tables(spark, medium_dir)
    plans = {r.plan_id: r.asDict(recursive=True) for r in t.plans.collect()}
    goals = {g["id"]: g for p in plans.values() for g in p["goals"]}
    new_id = max(goals)
    expected = {}
    for e in t.changes.where("kind = 'rencana'").orderBy("change_id").collect():
        plan = plans.get(e.plan_id)
        expected[e.change_id] = plan is not None
        if plan is None:
            continue
        plan.update({c: e[c] for c in edits.PLAN_COLUMNS if e[c]}, updated_at=edits.DEFAULT_NOW)
        for g in e.goals or []:
            if g.id is None:
                new_id += 1
                plan["goals"].append(dict(id=new_id, aspect_id=g.aspect_id, target=g.target, progress=g.progress or 0, status=g.status or "Belum", note=g.note))
            elif g.id in goals:
                goals[g.id].update(target=g.target, progress=g.progress, status=g.status, note=g.note)
    out = edits.patch_plans(t).collect()
    assert {r.change_id: r.accepted for r in out} == expected and not all(expected.values())
    stored = load_tables(spark, published[0]).plans.collect()
    assert len(stored) == len(plans)
    for row in stored:
        got, want = row.asDict(recursive=True), plans[row.plan_id]
        assert {c: got[c] for c in edits.PLAN_COLUMNS} == {c: want[c] for c in edits.PLAN_COLUMNS}
        assert [{k: v for k, v in g.items() if k != "updated_at"} for g in got["goals"]] == [
            {k: v for k, v in g.items() if k != "updated_at"} for g in want["goals"]]
