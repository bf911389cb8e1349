"""The streamed merges equal the batch merges whatever the batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pantau.operators.current import ATTENDANCE_COLUMNS, SCORE_COLUMNS, current_attendance, current_scores
from pantau.streaming import ingest


def split_feed(spark, src, folder, parts):
    raw = spark.read.parquet(src)
    for i in range(parts):
        # Later versions may arrive before earlier ones: files are cut by id, not by time.
        raw.where(F.pmod(F.hash("student_id", "day"), F.lit(parts)) == i).write.parquet(os.path.join(folder, f"f{i}"))
    return raw


def test_score_stream_equals_batch(spark, medium_dir, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    raw = split_feed(spark, f"{medium_dir}/assessments.parquet", feed, 3)
    files = os.path.join(scratch_dir, "flat")
    spark.read.parquet(*[os.path.join(feed, f"f{i}") for i in range(3)]).repartition(6).write.parquet(files)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = ingest.start_score_stream(spark, files, out, cp, files_per_batch=2)
    q.awaitTermination()
    q = ingest.start_score_stream(spark, files, out, cp, files_per_batch=2)  # restart: nothing new
    q.awaitTermination()
    got = spark.read.parquet(out).select(*SCORE_COLUMNS)
    want = current_scores(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_attendance_stream_equals_batch(spark, odd_dir, scratch_dir):
    files = os.path.join(scratch_dir, "flat")
    raw = spark.read.parquet(f"{odd_dir}/attendance.parquet")
    raw.repartition(5).write.parquet(files)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = ingest.start_attendance_stream(spark, files, out, os.path.join(scratch_dir, "rejects"), cp,
                                       files_per_batch=1)
    q.awaitTermination()
    got = spark.read.parquet(out).select(*ATTENDANCE_COLUMNS)
    want = current_attendance(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert rejects.select("attendance_id").distinct().count() == raw.where(
        ~F.lower(F.trim("status")).isin("hadir", "sakit", "izin", "alpha")).select("attendance_id").distinct().count()


def test_submission_stream_merges_and_alerts_once(spark, small_dir, scratch_dir):
    import json

    from pantau import load_tables
    from pantau.plans import attendance

    t = load_tables(spark, small_dir)
    # A student whose latest record is not Alpha, so only the third new Alpha day completes a run of three.
    calm = attendance.absence_streaks(t).where(F.col("open_alpha_run") == 0).select("student_id")
    st = (t.students.where(F.col("active") & F.col("class_id").isNotNull()).join(calm, "student_id", "left_semi")
          .orderBy("student_id").first())
    src = os.path.join(scratch_dir, "subs")
    os.makedirs(src)
    # Made-up attendance forms for the test: three school days of unexcused absence for one student.
    for i, day in enumerate(["2025-04-01", "2025-04-02", "2025-04-03"]):
        body = {"kelas_id": st.class_id, "tanggal": day,
                "absensi_list": [{"siswa_id": st.student_id, "status": "Alpha", "keterangan": None}]}
        with open(os.path.join(src, f"f{i}.json"), "w") as fh:
            fh.write(json.dumps({"submission_id": i + 1, "actor_id": 3, "body": json.dumps(body)}) + "\n")
    out, cp, alerts = (os.path.join(scratch_dir, n) for n in ("current", "cp", "alerts"))
    q = ingest.start_submission_stream(spark, small_dir, src, "attendance", out, cp, alerts, files_per_batch=1)
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.where((F.col("student_id") == st.student_id) & (F.col("day") >= "2025-04-01")).count() == 3
    assert got.count() == attendance.current_attendance(t).count() + 3
    fired = spark.read.parquet(alerts).collect()
    assert [(r.student_id, str(r.day)) for r in fired] == [(st.student_id, "2025-04-03")]
