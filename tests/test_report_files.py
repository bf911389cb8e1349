"""Class reports: the rows, the documents read back, and what is registered."""

from __future__ import annotations

import json

from pantau import load_tables
from pantau.plans import progress, report_files


def test_class_reports_are_stored_and_registered(spark, small_dir, monkeypatch):
    published = []
    publish = report_files.publish_under_checkpoints
    monkeypatch.setattr(report_files, "publish_under_checkpoints", lambda *a: published.append(publish(*a)) or published[-1])
    t = load_tables(spark, small_dir)
    found = report_files.publish_class_reports(t, month=2, year=2025).collect()
    assert {r.class_id for r in found} == {r.class_id for r in t.school_classes.where("active").collect()}
    expected: dict = {}
    for r in progress.class_report(t, month=2, year=2025).orderBy("student_id").collect():
        expected.setdefault(r.class_id, []).append(tuple(r[c] for c in report_files.STUDENT))
    sentences = {r.class_id: r.narrative for r in progress.class_narrative(t, month=2, year=2025).collect()}
    for r in found:
        assert [tuple(s) for s in r.students] == expected.get(r.class_id, [])
        assert (r.student_count, r.narrative, r.title) == (len(r.students), sentences[r.class_id], f"Laporan Kelas 2025-02 - {r.class_name}")
        (document,) = map(json.loads, (line.value for line in spark.read.text(r.file_path).collect()))
        assert [s["student_id"] for s in document["students"]] == [s.student_id for s in r.students]
        assert (document["title"], document["narrative"]) == (r.title, r.narrative)
    new = load_tables(spark, published[0])
    reports = new.reports.join(t.reports, "report_id", "left_anti").collect()
    assert {(r.class_id, r.title, r.file_path, r.student_count, r.kind, r.created_by, r.status) for r in reports} == {
        (r.class_id, r.title, r.file_path, r.student_count, "Kelas", 1, "Final") for r in found}
    log = new.activity_log.where("action = 'Generate Laporan'").count() - t.activity_log.where("action = 'Generate Laporan'").count()
    assert len(reports) == log == len(found)
