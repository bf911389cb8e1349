"""Waiting daily forms against a plain replay, and a second run of the same forms."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from pantau import load_tables
from pantau.plans import forms
from pantau.operators import facts
from tests.conftest import data_root
from tests.frames import D, TS, account, att, student, tables

STATUSES = {s.lower(): s for s in ("Hadir", "Sakit", "Izin", "Alpha")}


def real_day(text: str | None) -> dt.date | None:
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    except ValueError:
        return None


def replay(t) -> tuple[set, dict, dict, set]:
    """Alerts, current statuses and scores after all forms, and the refused forms, by walking through them."""
    actors = {r.user_id: r for r in t.accounts.where("active").collect()}
    students, classes, aspects = ({r[0] for r in df.select(c).collect()} for df, c in (
        (t.students, "student_id"), (t.school_classes, "class_id"), (t.aspects, "aspect_id")))
    records = {(r.student_id, r.day): (r.status, r.recorded_by) for r in facts.attendance(t).collect()}
    scores = {(r.student_id, r.day, r.aspect_id): r.score for r in facts.full_scores(t).collect()}

    def alerts() -> set:
        days: dict = {}
        for (s, day), (status, by) in records.items():
            days.setdefault(s, []).append((day, status, by))
        last = {s: sorted(d, key=lambda x: x[0])[-3:] for s, d in days.items()}
        return {(s, d[-1][0], d[-1][2]) for s, d in last.items() if len(d) == 3 and all(x[1] == "Alpha" for x in d)}

    before, absent, refused = {a[:2] for a in alerts()}, set(), set()
    for f in t.changes.where("kind in ('absensi', 'perkembangan')").orderBy("change_id").collect():
        actor, day = actors.get(f.actor_id), real_day(f.day)
        if f.kind == "absensi":
            if not (actor and actor.role in ("guru", "admin") and day and f.class_id is not None and f.attendance_list is not None):
                refused.add(f.change_id)
                continue
            for item in f.attendance_list:
                status = STATUSES.get((item.status or "").strip(" ").lower())
                if status and item.student_id in students and f.class_id in classes:
                    records[item.student_id, day] = (status, f.actor_id)
                    if status == "Alpha":
                        absent.add(item.student_id)
        elif not (actor and actor.teacher_id is not None and day and f.student_id is not None and f.score_list):
            refused.add(f.change_id)
        else:
            for item in f.score_list:
                if item.score is not None and f.student_id in students and item.aspect_id in aspects:
                    scores[f.student_id, day, item.aspect_id] = item.score
    raised = {a for a in alerts() if a[0] in absent and a[:2] not in before}
    return raised, {k: v[0] for k, v in records.items()}, scores, refused


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forms_and_a_second_run(spark, monkeypatch, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    published = []
    publish = forms.publish_under_checkpoints
    monkeypatch.setattr(forms, "publish_under_checkpoints", lambda *a: published.append(publish(*a)) or published[-1])
    t = load_tables(spark, folder)
    raised, statuses, scores, refused = replay(t)
    assert {(r.student_id, r.day, r.sender_id) for r in forms.submission_ingest(t).collect()} == raised
    new = load_tables(spark, published[0])
    assert {(r.student_id, r.day): r.status for r in new.attendance.collect()} == statuses
    assert {(r.student_id, r.day, r.aspect_id): r.score for r in new.assessments.collect()} == scores
    assert new.messages.count() == t.messages.count() + len(raised)
    listed = spark.read.parquet(f"{published[0]}/refused_forms.parquet")
    assert {r.change_id for r in listed.where("position is null").collect()} == refused
    again = t.replace(attendance=new.attendance, assessments=new.assessments, messages=new.messages)
    assert forms.submission_ingest(again).count() == 0


def test_an_older_absence_can_complete_the_three(spark):
    # Made-up records and a made-up form: the latest two days are unexcused, and the form adds the day before them.
    t = tables(spark, accounts=[account(2, "kepsek"), account(3, "guru", teacher_id=1)], students=[student(7, 10, name="Ani")],
               school_classes=[dict(class_id=10, name="A", level_id=1, level_name="SDLB", school_year="2024/2025")],
               attendance=[att(i, 7, D(2025, 3, 17 + i), "Alpha", TS(2025, 3, 20, 7), recorded_by=9) for i in (1, 2)],
               changes=[dict(change_id=1, kind="absensi", actor_id=3, day="2025-03-17", class_id=10, attendance_list=[(7, " ALPHA", None), (8, "Alpha", None)])])
    assert [(r.day, r.sender_id, r.recipient_id) for r in forms.submission_ingest(t).collect()] == [(D(2025, 3, 19), 9, 2)]
