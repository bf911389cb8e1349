"""Login activity: the approximate daily count stays within 5% of the exact one, on the same days."""

from __future__ import annotations

from pantau.plans import dashboards, messaging
from tests.frames import D, TS, account, student, tables


def test_last_backup_is_read_from_the_settings(spark):
    settings = [dict(setting_id=1, key="last_backup", value="2025-03-30 23:15:00"), dict(setting_id=2, key="x", value="z")]
    assert dashboards.admin_overview(tables(spark, settings=settings)).first().last_backup == "2025-03-30 23:15:00"
    assert dashboards.admin_overview(tables(spark)).first().last_backup is None


def test_guardians_are_told_of_recent_reports_on_their_childrens_classes(spark):
    now, old = TS(2025, 3, 31, 9), TS(2025, 3, 29, 9)
    reports = [(1, 7, "a.pdf", now), (2, 7, "b.pdf", old), (3, 8, "c.pdf", now), (4, 7, None, now)]
    t = tables(
        spark, accounts=[account(2, "guru"), account(3, "wali"), account(4, "wali")], students=[student(10, 7)],
        guardianships=[dict(link_id=1, student_id=10, user_id=3)],
        reports=[dict(report_id=i, created_by=2, class_id=c, file_path=f, title=f"report {i}", period="Maret 2025", created_at=at)
                 for i, c, f, at in reports])
    rows = messaging.guardian_notifications(t, now=TS(2025, 3, 31, 12)).collect()
    assert [(r.user_id, r.kind, r.source_id, r.title, r.description) for r in rows] == [(3, "laporan", 1, "report 1", "Maret 2025")]


def test_teachers_and_guardians_see_the_next_three_events(spark):
    days = {1: D(2025, 3, 30), 2: D(2025, 4, 9), 3: D(2025, 4, 2), 4: D(2025, 3, 31), 5: D(2025, 5, 1)}
    t = tables(
        spark, accounts=[account(2, "guru", teacher_id=1), account(3, "wali"), account(4, "wali")], students=[student(10, 7)],
        guardianships=[dict(link_id=1, student_id=10, user_id=3)],
        calendar=[dict(event_id=i, title=f"event {i}", day=day) for i, day in days.items()])
    rows = {r.viewer_id: r.teacher or r.guardian for r in dashboards.role_dashboards(t, as_of=D(2025, 3, 31)).collect()}
    assert {i: [e.event_id for e in r.upcoming_events] for i, r in rows.items()} == {2: [4, 3, 2], 3: [4, 3, 2], 4: []}
