"""Repeated-absence alerts in batch and as a stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pantau import load_tables
from pantau.plans import attendance
from pantau.streaming import alerts
from tests.frames import D, TS, account, att, frame, student, tables


def alert_tables(spark):
    acc = [account(2, "kepsek"), account(3, "guru", teacher_id=1), account(9, "kepsek")]
    st = [student(1, 10, name="Ani"), student(2, 10), student(3, 10)]
    rows = [
        # Student 1: three Alpha records with gaps between the days -> alert on the latest day.
        att(1, 1, D(2025, 3, 3), "Hadir", TS(2025, 3, 3, 7)), att(2, 1, D(2025, 3, 5), "Alpha", TS(2025, 3, 5, 7)),
        att(3, 1, D(2025, 3, 10), "Alpha", TS(2025, 3, 10, 7)), att(4, 1, D(2025, 3, 14), "alpha", TS(2025, 3, 14, 7)),
        # Student 2: only two records.
        att(5, 2, D(2025, 3, 13), "Alpha", TS(2025, 3, 13, 7)), att(6, 2, D(2025, 3, 14), "Alpha", TS(2025, 3, 14, 7)),
        # Student 3: three Alpha, the middle one corrected to Izin later.
        att(7, 3, D(2025, 3, 12), "Alpha", TS(2025, 3, 12, 7)), att(8, 3, D(2025, 3, 13), "Alpha", TS(2025, 3, 13, 7)),
        att(9, 3, D(2025, 3, 14), "Alpha", TS(2025, 3, 14, 7)), att(10, 3, D(2025, 3, 13), "Izin", TS(2025, 3, 20, 7)),
    ]
    return tables(spark, accounts=acc, students=st, attendance=rows)


def test_batch_alert_cases(spark):
    out = attendance.absence_alerts(alert_tables(spark)).collect()
    assert [(r.student_id, r.day, r.recipient_id, r.sender_id) for r in out] == [(1, D(2025, 3, 14), 2, 3)]
    assert out[0].body == "Ani telah absen tanpa keterangan 3 hari berturut-turut."
    assert out[0].subject == "Alert: Siswa Alpha 3x Berturut"


def test_alerts_are_not_sent_again_for_a_published_version(spark, scratch_dir):
    t = alert_tables(spark)
    first, _ = attendance.write_attendance_with_alerts(t, scratch_dir, TS(2025, 3, 31))
    for name in ("accounts", "students"):
        t.table(name).write.parquet(f"{first}/{name}.parquet")
    second, _ = attendance.write_attendance_with_alerts(load_tables(spark, first), scratch_dir, TS(2025, 3, 31))
    assert [load_tables(spark, v).messages.count() for v in (first, second)] == [1, 1]
    assert spark.read.parquet(f"{second}/absence_alert_log.parquet").count() == 1


def test_streaks_agree_with_alerts(spark, medium_dir):
    streaks = attendance.absence_streaks(spark, medium_dir).where(F.col("open_alpha_run") >= 3).select("student_id")
    alerted = attendance.absence_alerts(spark, medium_dir).select("student_id")
    assert sorted(streaks.collect()) == sorted(alerted.collect())


def test_stream_matches_batch_across_batches_and_restart(spark, medium_dir, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    raw = spark.read.parquet(f"{medium_dir}/attendance.parquet")
    # Arrival in four files, one micro-batch each, in an order unrelated to the days.
    for i in range(4):
        raw.where(F.pmod(F.col("attendance_id"), F.lit(4)) == i).write.parquet(os.path.join(feed, f"part{i}"))
    files = os.path.join(scratch_dir, "files")
    spark.read.parquet(*[os.path.join(feed, f"part{i}") for i in range(4)]).coalesce(4).write.parquet(files)
    out = os.path.join(scratch_dir, "alerts")
    cp = os.path.join(scratch_dir, "cp")
    q = alerts.start_alert_stream(spark, medium_dir, files, out, cp, files_per_batch=2)
    q.awaitTermination()
    # A restart with nothing new must not add or repeat alerts.
    q = alerts.start_alert_stream(spark, medium_dir, files, out, cp, files_per_batch=2)
    q.awaitTermination()
    got = alerts.read_alerts(spark, out)
    want = attendance.absence_alerts(spark, medium_dir)
    assert got.count() == got.dropDuplicates(["student_id", "day"]).count()
    assert want.exceptAll(got).count() == 0
    messages = alerts.read_messages(spark, medium_dir, out)
    assert messages.count() == spark.read.parquet(f"{medium_dir}/messages.parquet").count() + got.count()
    assert messages.count() == messages.select("message_id").distinct().count()


def test_stream_alerts_name_the_sender_of_the_row_that_completed_them(spark, scratch_dir, monkeypatch):
    # Made-up records in three files; files are read one by one in the order of their times.
    monkeypatch.setattr(alerts, "WHOLE_EVERY", 2)
    days = [D(2025, 3, d) for d in (3, 4, 5, 6)]
    batches = [[att(1, 1, days[0], "Alpha", TS(2025, 3, 3), recorded_by=3), att(2, 1, days[1], "Hadir", TS(2025, 3, 4), recorded_by=4),
                att(3, 1, days[2], "Alpha", TS(2025, 3, 5), recorded_by=5), att(4, 2, days[0], "Alpha", TS(2025, 3, 3), recorded_by=3)],
               # The middle day is corrected, and then sent again as it was.
               [att(5, 1, days[1], "Alpha", TS(2025, 3, 7), recorded_by=6), att(6, 1, days[1], "Alpha", TS(2025, 3, 8), recorded_by=7)],
               [att(7, 1, days[2], "Izin", TS(2025, 3, 9), recorded_by=8), att(8, 2, days[1], "Alpha", TS(2025, 3, 9), recorded_by=8)],
               [att(9, 1, days[2], "Alpha", TS(2025, 3, 10), recorded_by=9), att(10, 2, days[2], "Alpha", TS(2025, 3, 9), recorded_by=4)],
               [att(11, 1, days[3], "Alpha", TS(2025, 3, 11), recorded_by=4)]]
    t = tables(spark, accounts=[account(2, "kepsek")], students=[student(1, 10), student(2, 10)], attendance=[])
    for name in ("accounts", "students", "messages"):
        t.table(name).write.parquet(f"{scratch_dir}/{name}.parquet")
    for rows in batches:
        frame(spark, "attendance", rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        alerts.start_alert_stream(spark, scratch_dir, f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/cp").awaitTermination()
    found = sorted((r.student_id, r.day, r.sender_id) for r in alerts.read_alerts(spark, f"{scratch_dir}/out").collect())
    assert found == [(1, days[2], 6), (1, days[3], 4), (2, days[2], 4)]
