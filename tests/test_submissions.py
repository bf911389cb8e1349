"""The daily submission path: flatten, validate, merge by key, alert once."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pantau.operators.current import current_attendance, current_scores
from pantau.plans import submissions
from tests.frames import D, TS, account, att, score, student, tables

NOW = dt.datetime(2025, 3, 20, 9, 0, 0)


def subs(spark, rows):
    return spark.createDataFrame([(i, a, json.dumps(b)) for i, a, b in rows],
                                 "submission_id long, actor_id long, body string")


def test_flatten_rejects_missing_header_and_empty_scores(spark):
    # Made-up submissions for the test.
    s = subs(spark, [
        (1, 3, {"siswa_id": 7, "tanggal": "2025-03-20",
                "aspek_list": [{"aspek_id": 1, "capaian": 80}, {"aspek_id": 2, "capaian": 0, "catatan": "ok"}]}),
        (2, 3, {"tanggal": "2025-03-20", "aspek_list": [{"aspek_id": 1, "capaian": 80}]}),
        (3, 3, {"siswa_id": 7, "tanggal": "2025-03-20", "aspek_list": []}),
    ])
    items, rejects = submissions.flatten_submissions(s, "scores")
    assert [(r.submission_id, r.position, r.aspek_id, r.capaian) for r in items.orderBy("position").collect()] == [
        (1, 0, 1, 80), (1, 1, 2, 0)]
    assert sorted((r.submission_id, r.reason) for r in rejects.collect()) == [(2, "missing_field"), (3, "empty_list")]


def test_score_merge_keeps_id_and_needs_a_teacher(spark):
    t = tables(spark, accounts=[account(3, "guru", teacher_id=1), account(4, "guru")],
               assessments=[score(50, 7, D(2025, 3, 20), 1, 60, TS(2025, 3, 20, 8))])
    current = current_scores(t.assessments)
    s = subs(spark, [
        (1, 3, {"siswa_id": 7, "tanggal": "2025-03-20",
                "aspek_list": [{"aspek_id": 1, "capaian": 70}, {"aspek_id": 2, "capaian": None}]}),
        (2, 3, {"siswa_id": 7, "tanggal": "2025-03-20", "aspek_list": [{"aspek_id": 1, "capaian": 0}]}),
        (3, 4, {"siswa_id": 7, "tanggal": "2025-03-20", "aspek_list": [{"aspek_id": 3, "capaian": 90}]}),
    ])
    items, _ = submissions.flatten_submissions(s, "scores")
    merged, rejects = submissions.upsert_assessments(t, current, items, NOW)
    rows = [(r.assessment_id, r.aspect_id, r.score, r.created_at) for r in merged.collect()]
    assert rows == [(50, 1, 0, TS(2025, 3, 20, 8))]
    assert [r.reason for r in rejects.collect()] == ["no_teacher_profile"]


def test_attendance_batch_alerts_once(spark):
    t = tables(spark, accounts=[account(2, "kepsek"), account(3, "guru", teacher_id=1)],
               students=[student(7, 10, name="Ani")],
               attendance=[att(1, 7, D(2025, 3, 17), "Alpha", TS(2025, 3, 17, 7)),
                           att(2, 7, D(2025, 3, 18), "Alpha", TS(2025, 3, 18, 7))])
    current = current_attendance(t.attendance)
    s = subs(spark, [(1, 3, {"kelas_id": 10, "tanggal": "2025-03-19",
                             "absensi_list": [{"siswa_id": 7, "status": "alpha "}, {"siswa_id": 8, "status": "x"}]})])
    items, _ = submissions.flatten_submissions(s, "attendance")
    merged, alerts, rejects = submissions.upsert_attendance(t, current, items, NOW)
    got = [(r.student_id, r.day, r.sender_id, r.recipient_id) for r in alerts.collect()]
    assert got == [(7, D(2025, 3, 19), 3, 2)]
    assert [r.reason for r in rejects.collect()] == ["invalid_status"]
    # Submitting the same batch again against the merged table and the sent alerts raises nothing new.
    merged2, alerts2, _ = submissions.upsert_attendance(t, merged, items, NOW, sent_alerts=alerts)
    assert alerts2.count() == 0
    assert merged2.where(F.col("student_id") == 7).count() == 3
    msgs = submissions.append_alert_messages(t.messages, alerts, NOW)
    assert msgs.count() == 1


def test_replaying_a_score_batch_changes_nothing(spark, small_dir):
    from pantau import load_tables

    t = load_tables(spark, small_dir)
    current = current_scores(t.assessments)
    teacher = t.accounts.where(F.col("teacher_id").isNotNull()).orderBy("user_id").first().user_id
    st = t.students.orderBy("student_id").first().student_id
    s = subs(spark, [(1, teacher, {"siswa_id": st, "tanggal": "2025-03-31",
                                   "aspek_list": [{"aspek_id": a, "capaian": 70 + a} for a in range(1, 6)]})])
    items, _ = submissions.flatten_submissions(s, "scores")
    once, _ = submissions.upsert_assessments(t, current, items, NOW)
    twice, _ = submissions.upsert_assessments(t, once, items, NOW)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == current.count() + once.join(current, ["student_id", "day", "aspect_id"], "left_anti").count()


def test_a_malformed_day_is_refused(spark):
    # Made-up submissions for the test; the last day does not exist.
    one = {"siswa_id": 7, "aspek_list": [{"aspek_id": 1, "capaian": 80}]}
    s = subs(spark, [(i, 3, {**one, "tanggal": day}) for i, day in enumerate(["2025-03-20", "20/03/2025", " ", "2025-02-30"])])
    items, rejects = submissions.flatten_submissions(s, "scores")
    assert [r.submission_id for r in items.collect()] == [0]
    assert sorted((r.submission_id, r.reason) for r in rejects.collect()) == [
        (1, "invalid_date"), (2, "missing_field"), (3, "invalid_date")]


def test_merging_only_the_touched_days_gives_the_same_rows_and_alerts(spark):
    t = tables(spark, accounts=[account(2, "kepsek"), account(3, "guru", teacher_id=1)], students=[student(7, 10, name="Ani")],
               attendance=[att(1, 7, D(2025, 3, 17), "Alpha", TS(2025, 3, 17, 7)),
                           att(2, 7, D(2025, 3, 18), "Alpha", TS(2025, 3, 18, 7))])
    current = current_attendance(t.attendance)
    s = subs(spark, [(1, 3, {"kelas_id": 10, "tanggal": "2025-03-19", "absensi_list": [{"siswa_id": 7, "status": "Alpha"}]})])
    items, _ = submissions.flatten_submissions(s, "attendance")
    whole, alerts, _ = submissions.upsert_attendance(t, current, items, NOW)
    part, same, _ = submissions.upsert_attendance(t, current, items, NOW, days=[D(2025, 3, 19)])
    assert [r.attendance_id for r in part.collect()] == [3]
    assert whole.where("day = '2025-03-19'").collect() == part.collect()
    assert alerts.collect() == same.collect() and same.count() == 1
