"""Announcement feeds and notices: who sees what, and that no large product of viewers and announcements is moved."""

from __future__ import annotations

from pantau.operators import facts
from pantau.plans import messaging
from tests.frames import D, TS, account, student, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def school(spark):
    # Made-up accounts, announcements and receipts: 1 was read by many, 2 is for class 7, and a receipt of 3 lacks its reader.
    seen = lambda *ids: [(i, TS(2025, 3, 31, 10)) for i in ids]
    sent = [(1, "semua", None, seen(3, *range(100, 200))), (2, "wali", 7, []), (3, "wali", None, seen(None, 4)), (4, "guru", 7, seen(2)), (5, "semua", None, None)]
    last = dict(last_login=TS(2025, 3, 30))
    return tables(
        spark, accounts=[account(2, "guru", teacher_id=1, **last), account(3, "wali", **last), account(4, "wali", **last)],
        students=[student(10, 7), student(11, 8)],
        guardianships=[dict(link_id=i, student_id=s, user_id=u) for i, s, u in ((1, 10, 3), (2, 11, 4))],
        announcements=[dict(announcement_id=i, sender_id=2, title=f"title {i}", body=f"body {i}", target_role=role, class_id=c, status="Terkirim",
                            created_at=TS(2025, 3, 31, i), reads=reads) for i, role, c, reads in sent])


def test_the_feed_knows_readers_and_looks_nothing_up_after_pairing(spark):
    feed = messaging.announcement_feed(school(spark), as_of=D(2025, 3, 31))
    assert {(r.viewer_id, r.announcement_id): r.has_read for r in feed.collect()} == {
        (2, 1): False, (2, 4): True, (2, 5): None, (3, 1): True, (3, 2): False, (3, 3): None, (3, 5): None,
        (4, 1): False, (4, 3): True, (4, 5): None}
    assert {r.announcement_id: r.total_reads for r in feed.collect()}[1] == 101
    joins = [line for line in plan(feed).splitlines() if "Join" in line]
    assert "_line" in joins[0]


def test_guardians_get_the_newest_unread_announcements_without_a_product(spark):
    notices = messaging.guardian_notifications(school(spark), k=2, now=TS(2025, 3, 31, 12))
    assert sorted((r.user_id, r.rank, r.source_id, r.title, r.description) for r in notices.collect()) == [
        (3, 1, 5, "title 5", "body 5"), (3, 2, 3, "title 3", "body 3"), (4, 1, 5, "title 5", "body 5"), (4, 2, 1, "title 1", "body 1")]
    assert "_line" not in plan(notices)


def test_merging_versions_moves_each_value_once(spark):
    t = school(spark)
    for merged in (facts.full_scores(t), facts.attendance(t)):
        assert "max_by" not in plan(merged) and "min_by" not in plan(merged)
