"""Waiting edits against a plain replay, one edit after the other."""

from __future__ import annotations

import os

import pytest

from pantau import load_tables
from pantau.plans import edits
from tests.conftest import data_root
from tests.frames import D, account, student, tables

GENDERS = {"Laki-laki": "L", "Perempuan": "P"}


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def replay(t, kind: str, history: list | None = None) -> dict:
    """Outcome of every waiting edit of a kind, and the rows after all of them, by walking through the edits."""
    accounts, students, classes = ({r[k]: r for r in rows(df)} for df, k in (
        (t.accounts, "user_id"), (t.students, "student_id"), (t.school_classes, "class_id")))
    before = {u: dict(a) for u, a in accounts.items()}
    claimed, numbers, guardians, decided = {}, {}, {}, []
    flags = {(r["class_id"], r["teacher_id"]): r["homeroom"] for r in rows(t.class_teachers)}
    teachers = {a["teacher_id"] for a in before.values()} - {None}
    stored_emails, stored_numbers = {}, {}
    for a in before.values():
        stored_emails.setdefault((a["email"] or "").lower(), set()).add(a["user_id"])
    for s in students.values():
        stored_numbers.setdefault(s["student_no"], set()).add(s["student_id"])

    def change(table, e, key, new):
        row = table[e[key]]
        for c, v in new.items():
            if history is not None and row[c] != v:
                text = lambda x: None if x is None else str(x).lower() if isinstance(x, bool) else str(x)
                history.append((e["change_id"], e[key], c, text(row[c]), text(v)))
            row[c] = v

    for e in sorted(rows(t.changes.where(f"kind = '{kind}'")), key=lambda e: e["change_id"]):
        ok = False
        if kind == "akun" and e["user_id"] in accounts and before.get(e["actor_id"], {}).get("active"):
            if e["actor_id"] == e["user_id"]:
                email = (e["email"] or "").lower()
                others = (stored_emails.get(email, set()) | claimed.get(email, set())) - {e["user_id"]}
                ok = bool(e["name"] and e["email"] and not others)
                if ok:
                    claimed.setdefault(email, set()).add(e["user_id"])
                    change(accounts, e, "user_id", {"name": e["name"], "email": e["email"], "phone": e["phone"] or None})
            elif before[e["actor_id"]]["role"] == "admin" and e["name"] is not None:
                ok = True
                change(accounts, e, "user_id", {c: e[c] for c in ("name", "phone", "active")})
        if kind == "siswa" and e["student_id"] in students:
            others = (stored_numbers.get(e["student_no"], set()) | numbers.get(e["student_no"], set())) - {e["student_id"]}
            guardian = before.get(e["guardian_id"], {})
            ok = bool(e["student_no"] and e["name"] and e["birth_date"] and e["gender"] and not others
                      and (e["class_id"] is None or e["class_id"] in classes)
                      and (e["guardian_id"] is None or (guardian.get("active") and guardian["role"] == "wali")))
            if ok:
                numbers.setdefault(e["student_no"], set()).add(e["student_id"])
                new = {c: e[c] for c in edits.STUDENT_COLUMNS} | {
                    "gender": GENDERS.get(e["gender"], e["gender"]), "address": e["address"] or None,
                    "special_need": e["special_need"] or None, "active": e["active"] is not False}
                change(students, e, "student_id", new)
                if e["guardian_id"] is not None:
                    guardians[e["student_id"]] = e["guardian_id"]
        if kind == "kelas" and e["class_id"] in classes:
            teacher = e["homeroom_teacher_id"] if e["homeroom_sent"] else None
            ok = teacher is None or teacher in teachers
            if ok:
                change(classes, e, "class_id", {c: e[c] for c in edits.CLASS_COLUMNS})
                if e["homeroom_sent"]:
                    flags = {k: v and k[0] != e["class_id"] for k, v in flags.items()}
                    if teacher is not None:
                        flags[e["class_id"], teacher] = True
        decided.append((e, ok))
    return {"akun": accounts, "siswa": students, "kelas": classes, "decided": decided, "guardians": guardians, "flags": flags}


@pytest.fixture(params=["sf0.01", "odd"])
def school(spark, request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} folder")
    return load_tables(spark, folder)


def compare_accounts(t):
    expected = replay(t, "akun")
    found = {r.change_id: r for r in edits.account_edits(t).collect()}
    assert len(found) == len(expected["decided"])
    for e, ok in expected["decided"]:
        r, after = found[e["change_id"]], expected["akun"].get(e["user_id"], {})
        assert (r.accepted, r.reason is None) == (ok, ok)
        assert tuple(r[c] for c in edits.ACCOUNT_COLUMNS) == tuple(after.get(c) for c in edits.ACCOUNT_COLUMNS)
    return found


def test_account_edits(school):
    compare_accounts(school)


def test_update_students(school):
    expected = replay(school, "siswa")
    found = {r.change_id: r for r in edits.update_students(school).collect()}
    assert len(found) == len(expected["decided"])
    for e, ok in expected["decided"]:
        r, after = found[e["change_id"]], expected["siswa"].get(e["student_id"], {})
        assert (r.accepted, r.reason is None, r.new_guardian_id) == (ok, ok, expected["guardians"].get(e["student_id"]))
        assert tuple(r[c] for c in edits.STUDENT_COLUMNS) == tuple(after.get(c) for c in edits.STUDENT_COLUMNS)


def test_update_classes(school):
    expected = replay(school, "kelas")
    found = {r.class_id: r for r in edits.update_classes(school).collect()}
    assert set(found) == set(expected["kelas"])
    for c, after in expected["kelas"].items():
        flagged = sorted({teacher for (cls, teacher), on in expected["flags"].items() if cls == c and on})
        assert (found[c].name, found[c].capacity, found[c].active, found[c].homeroom_teachers) == (
            after["name"], after["capacity"], after["active"], flagged)


def test_edit_history(school):
    history: list = []
    for kind in ("akun", "siswa", "kelas"):
        replay(school, kind, history)
    found = [(r.change_id, r.row_id, r.column_name, r.old_value, r.new_value) for r in edits.edit_history(school).collect()]
    assert sorted(found, key=str) == sorted(history, key=str)


def edit(change_id, **fields) -> dict:
    return {"change_id": change_id, **fields}


def test_an_email_has_one_owner_for_the_whole_batch(spark):
    # Made-up edits: two people swap emails, two want the same free one, one is inactive, one edits others without being an administrator.
    mine = lambda i, user, email, **kw: edit(i, kind="akun", actor_id=user, user_id=user, name=f"n{i}", email=email, **kw)
    t = tables(spark, accounts=[account(1, "admin"), *[account(u, "wali", email=f"{u}@x") for u in (2, 3, 4, 5)], account(6, "wali", active=False)],
               changes=[mine(1, 2, "3@X"), mine(2, 3, "2@x"), mine(3, 4, "free@x", phone=""), mine(4, 5, "FREE@x"), mine(5, 4, "other@x"),
                        mine(6, 5, "free@x"), mine(7, 6, "six@x"), edit(8, kind="akun", actor_id=2, user_id=3, name="no"),
                        edit(9, kind="akun", actor_id=1, user_id=5, name="", active=False), edit(10, kind="akun", actor_id=1, user_id=99, name="x")])
    found = compare_accounts(t)
    assert [i for i, r in sorted(found.items()) if r.accepted] == [3, 5, 9]


def test_students_and_links_are_published_together(spark, monkeypatch):
    # Made-up forms for the test.
    published = []
    publish = edits.publish_under_checkpoints
    monkeypatch.setattr(edits, "publish_under_checkpoints", lambda *a: published.append(publish(*a)) or published[-1])
    form = lambda i, s, **kw: edit(i, kind="siswa", student_id=s, **({"student_no": f"{s:010d}", "name": f"s{i}", "birth_date": D(2012, 1, 1), "gender": "P"} | kw))
    t = tables(spark, accounts=[account(1, "admin"), account(5, "wali"), account(6, "wali"), account(7, "guru")], students=[student(1, None), student(2, None)],
               guardianships=[dict(link_id=3, student_id=1, user_id=5, relationship="Ayah", is_primary=True)],
               changes=[form(1, 1, guardian_id=5, relationship=""), form(2, 1, guardian_id=6), form(3, 2, guardian_id=7), form(4, 2, student_no="0000000001")])
    assert [r.new_guardian_id for r in edits.update_students(t).orderBy("change_id").collect()] == [6, 6, None, None]
    new = load_tables(spark, published[0])
    assert sorted((r.user_id, r.relationship, r.is_primary) for r in new.guardianships.collect()) == [(5, "Ayah", False), (5, "Wali", False), (6, "Wali", True)]
    assert sorted(r.detail for r in new.activity_log.collect()) == ["Siswa diperbarui: s1", "Siswa diperbarui: s2"]
    assert sorted(r.name for r in new.students.collect()) == ["s2", "student 2"]
