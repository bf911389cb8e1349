"""Bulk changes: validation, normalisation, order inside a batch, and rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pantau.plans import changes
from tests.frames import D, account, frame, tables

NOW = dt.datetime(2025, 3, 31, 12, 0, 0)


def test_student_submissions(spark):
    empty = frame(spark, "students", [])
    # Made-up form submissions for the test.
    subs = spark.createDataFrame([
        (1, "0000000001", "Ani", "2012-05-01", "Perempuan", "", "", "12abc", "2020"),
        (2, "0000000001", "Budi", "2012-05-02", "Laki-laki", "Jl. X", "", "", ""),   # number already taken
        (3, "0000000003", "", "2012-05-03", "Laki-laki", "", "", "", ""),            # missing name
        (4, "0000000003", "Cici", "2012-05-03", "Perempuan", "", "Autisme", "7", ""),  # first valid one wins
    ], "seq long, student_no string, name string, birth_date string, gender string, address string, "
       "special_need string, class_id string, entry_year string")
    out = {r.seq: r for r in changes.student_submissions(empty, subs).collect()}
    assert out[1].accepted and out[1].gender == "P" and out[1].class_id == 12 and out[1].entry_year == 2020
    assert out[1].address is None and out[1].birth_date == D(2012, 5, 1) and out[1].active
    assert (out[2].accepted, out[2].reason) == (False, "duplicate_student_no")
    assert (out[3].accepted, out[3].reason) == (False, "missing_field")
    assert out[4].accepted and out[4].special_need == "Autisme"


def test_account_submissions_email_ignoring_case(spark):
    empty = frame(spark, "accounts", [])
    subs = spark.createDataFrame([
        (1, "Guru A", "A@school.test", "guru", None, None),
        (2, "Guru B", "a@school.test", "guru", None, "Terapis"),   # same email ignoring case
        (3, "Wali C", " a@school.test", "wali", None, None),       # leading space makes it different
        (4, "X", "x@school.test", "siswa", None, None),            # unknown role
        (5, "Guru D", "d@school.test", "guru", None, ""),
    ], "seq long, name string, email string, role string, phone string, specialty string")
    out = {r.seq: r for r in changes.account_submissions(empty, subs).collect()}
    assert out[1].accepted and out[1].has_profile and out[1].specialty == "Guru Kelas"
    assert out[2].reason == "duplicate_email" and not out[2].has_profile and out[2].specialty is None
    assert out[3].accepted and not out[3].has_profile
    assert out[4].reason == "invalid_role"
    assert out[5].specialty == "Guru Kelas"


def test_guardian_replay_last_accepted_is_primary(spark):
    t = tables(spark, accounts=[account(6, "wali"), account(7, "wali", active=False), account(8, "guru")])
    ch = spark.createDataFrame([(1, 1, 6, None), (2, 1, 6, "Ibu"), (3, 1, 7, "Ayah"), (4, 1, 8, "Ayah")],
                               "seq long, student_id long, user_id long, relationship string")
    out = {r.seq: r for r in changes.guardian_assignments(t, ch).collect()}
    assert (out[1].accepted, out[1].relationship, out[1].is_primary) == (True, "Wali", False)
    assert (out[2].accepted, out[2].is_primary) == (True, True)
    assert (out[3].accepted, out[3].is_primary, out[4].accepted) == (False, None, False)
    links, rejects = changes.apply_guardian_assignments(t, ch, NOW)
    assert links.where(F.col("is_primary")).count() == 1 and rejects.count() == 2


def test_homeroom_update_demotes_and_assignment_merge(spark):
    classes = frame(spark, "school_classes", [])
    creates = spark.createDataFrame([(10, "I-A", 1, "SDLB", "2024/2025", 0, True)],
                                    "class_id long, name string, level_id long, level_name string, "
                                    "school_year string, capacity int, active boolean")
    assign = frame(spark, "class_teachers", [dict(id=1, class_id=10, teacher_id=1, homeroom=True),
                                             dict(id=2, class_id=10, teacher_id=2, homeroom=False)])
    updates = spark.createDataFrame([(5, 10, 2)], "seq long, class_id long, teacher_id long")
    new_classes, new_assign = changes.apply_class_changes(classes, assign, creates, updates)
    got = changes.class_homerooms(new_classes, new_assign).collect()
    assert [(r.class_id, r.capacity, r.homeroom_teacher_id) for r in got] == [(10, 10, 2)]
    ops = spark.createDataFrame([(1, "assign", 10, 1, True), (2, "assign", 10, 1, None), (3, "assign", 10, 3, True),
                                 (4, "remove", 10, 3, None)],
                                "seq long, op string, class_id long, teacher_id long, homeroom boolean")
    merged = changes.merge_assignments(assign.select("class_id", "teacher_id", "homeroom").where(F.lit(False)), ops)
    assert [(r.teacher_id, r.homeroom) for r in merged.collect()] == [(1, False)]


def test_main_target_composition(spark):
    t = tables(spark, accounts=[account(3, "guru", teacher_id=1), account(4, "guru")])
    subs = spark.createDataFrame([
        (1, 3, 5, "1", "2024/2025", None, None, " baca ", "", None, None, "sosial lama", "makan"),
        (2, 4, 5, "1", "2024/2025", None, None, "a", "b", "c", "d", None, None),
    ], "seq long, actor_id long, student_id long, semester string, school_year string, strengths string, "
       "barriers string, target_academic string, target_motor string, target_communication string, "
       "target_self_care string, target_social string, target_behavior string")
    out = {r.seq: r for r in changes.plan_submissions(t, subs).collect()}
    assert out[1].accepted and out[1].target_communication == "sosial lama" and out[1].target_self_care == "makan"
    assert out[1]._main == ("Kognitif:\n baca \n\nMotorik:\n-\n\nKomunikasi:\nsosial lama\n\nBina Diri:\nmakan")
    assert not out[2].accepted and out[2]._main is None


def test_mark_read_is_idempotent(spark, medium_dir):
    msgs = spark.read.parquet(f"{medium_dir}/messages.parquet")
    reqs = msgs.where(F.col("is_read")).select(F.col("recipient_id").alias("reader_id"), "sender_id").distinct()
    once = changes.mark_threads_read(msgs, reqs, NOW)
    twice = changes.mark_threads_read(once, reqs, NOW)
    assert once.exceptAll(twice).count() == 0


def test_receipts_first_wins(spark):
    existing = spark.createDataFrame([(1, 6, dt.datetime(2025, 3, 1))], "announcement_id long, user_id long, "
                                                                         "read_at timestamp_ntz")
    new = spark.createDataFrame([(1, 6, dt.datetime(2025, 2, 1)), (1, 7, dt.datetime(2025, 3, 2)),
                                 (1, 7, dt.datetime(2025, 3, 3))], existing.schema)
    out = sorted(tuple(r) for r in changes.insert_receipts_if_absent(existing, new).collect())
    assert out == [(1, 6, dt.datetime(2025, 2, 1)), (1, 7, dt.datetime(2025, 3, 2))]
    again = changes.insert_receipts_if_absent(changes.insert_receipts_if_absent(existing, new), new)
    assert sorted(tuple(r) for r in again.collect()) == out


def test_new_ids_continue_from_max(spark):
    from pantau.operators.ids import assign_ids

    rows = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("seq"))
    out = assign_ids(rows, "seq", "new_id", 41, partitions=5)
    got = sorted((r.seq, r.new_id) for r in out.collect())
    assert got == [(i, 42 + i) for i in range(1000)]


def test_account_edits_refuse_taken_email(spark):
    acc = frame(spark, "accounts", [account(1, "admin", email="a@school.test"), account(2, "guru", email="b@school.test")])
    edits = spark.createDataFrame([(1, 2, "Guru Baru", None, None, " A@School.test"), (2, 2, "", "0812", False, None)],
                                  "seq long, user_id long, name string, phone string, active boolean, email string")
    out, refused = changes.account_edits(acc, edits)
    row = out.where(F.col("user_id") == 2).first()
    assert (row.name, row.phone, row.active, row.email) == ("Guru Baru", "0812", False, "b@school.test")
    assert [r.reason for r in refused.collect()] == ["email_taken"]
    assert out.count() == 2


def test_mark_read_by_id_only_for_the_recipient(spark):
    msgs = frame(spark, "messages", [dict(message_id=1, sender_id=5, recipient_id=6, body="x", is_read=True),
                                     dict(message_id=2, sender_id=5, recipient_id=6, body="y", is_read=False)])
    req = spark.createDataFrame([(1, 6), (2, 7)], "message_id long, reader_id long")
    out = {r.message_id: (r.is_read, r.read_at) for r in changes.mark_read_by_id(msgs, req, NOW).collect()}
    assert out == {1: (True, NOW), 2: (False, None)}


def test_layout_upgrade_adds_missing_columns(spark, small_dir):
    from pantau.sources.tables import upgrade_layout

    old = spark.read.parquet(f"{small_dir}/students.parquet").drop("photo", "updated_at")
    new = upgrade_layout(old, "students")
    assert new.columns == [f.name for f in frame(spark, "students", []).schema.fields]
    assert new.where(F.col("photo").isNotNull()).count() == 0


def test_accepted_messages_and_announcements_are_appended(spark, small_dir):
    from pantau import load_tables

    t = load_tables(spark, small_dir)
    reqs = t.messages.select(F.col("message_id").alias("seq"), "sender_id", "recipient_id", "student_id",
                             "subject", "body")
    msgs, rejects = changes.apply_message_requests(t, reqs, NOW)
    accepted = changes.message_requests(t, reqs).where(F.col("accepted")).count()
    assert msgs.count() == t.messages.count() + accepted
    assert rejects.count() == t.messages.count() - accepted
    assert msgs.select("message_id").distinct().count() == msgs.count()
    areqs = t.announcements.select(F.col("announcement_id").alias("seq"), "sender_id", "title", "body",
                                   "target_role", "class_id", "status")
    anns, _ = changes.apply_announcement_requests(t, areqs, NOW)
    assert anns.select("announcement_id").distinct().count() == anns.count()
