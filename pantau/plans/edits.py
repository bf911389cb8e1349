"""Waiting edits of accounts, students, classes and learning plans, applied in the order in which they came.

Each ``*_edits`` function checks the edits and says what the accepted ones set.
The jobs publish the new tables, the decisions and the audit rows together, as
one version under the shared folder, and return what became of each row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_NOW
from pantau.functions.text import blank_to_null, is_blank
from pantau.operators.edits import accept_claims, altered_values, apply_edits, sets
from pantau.operators.ids import assign_ids, max_id
from pantau.plans.changes import GENDERS, apply_guardian_assignments
from pantau.plans.job import job
from pantau.sources.schemas import DOMAINS
from pantau.sources.sinks import publish_under_checkpoints
from pantau.sources.tables import Tables, read_table

ACCOUNT_COLUMNS = ["name", "email", "phone", "active"]
STUDENT_COLUMNS = ["student_no", "name", "birth_date", "gender", "address", "special_need", "class_id", "entry_year", "active"]
CLASS_COLUMNS = ["name", "capacity", "active"]
PLAN_COLUMNS = ["target_main", "status", "target_academic", "target_motor", "target_communication", "target_self_care"]


def _reason(*rules: tuple[F.Column, str]) -> F.Column:
    """The reason of the first rule that holds, else NULL."""
    return F.coalesce(*[F.when(broken, F.lit(reason)) for broken, reason in rules])


def _known(df: DataFrame, ids: DataFrame, column: str, flag: str) -> DataFrame:
    """``df`` with ``flag``: whether ``column`` is one of ``ids`` (a frame of one column)."""
    known = ids.select(F.col(ids.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(known, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def with_audit_rows(t: Tables, rows: DataFrame, now) -> DataFrame:
    """The activity log with ``rows`` (``seq``, ``user_id``, ``action``, ``detail``) appended."""
    new = assign_ids(rows, "seq", "id", max_id(t.activity_log, "id"))
    return t.activity_log.unionByName(new.select("id", "user_id", "action", "detail", F.lit(None).cast("string").alias("ip_address"),
                                                 F.lit(now).cast("timestamp_ntz").alias("created_at")))


# ---------------------------------------------------------------- accounts

def account_decisions(t: Tables) -> DataFrame:
    """Each account edit with the reason if it is refused, and what it sets.

    People edit their own name, email and phone. Administrators edit the name,
    phone and active flag of others. An email, compared ignoring case, belongs to one account.
    """
    accounts = t.accounts
    actors = accounts.where("active").select(F.col("user_id").alias("actor_id"), F.col("role").alias("_role"))
    edits = t.changes.where("kind = 'akun'").select("change_id", "actor_id", "user_id", *ACCOUNT_COLUMNS)
    edits = _known(edits, accounts.select("user_id"), "user_id", "_known").join(actors, "actor_id", "left")
    own = F.col("actor_id").eqNullSafe(F.col("user_id"))
    reason = _reason((~F.col("_known"), "unknown_account"), (F.col("_role").isNull(), "inactive_actor"),
                     (own & (is_blank("name") | is_blank("email")), "missing_field"),
                     (~own & (F.col("_role") != "admin"), "not_allowed"), (~own & F.col("name").isNull(), "missing_field"))
    edits = edits.withColumn("own", own).withColumn("reason", reason)
    holders = accounts.select(F.lower("email").alias("value"), F.col("user_id").alias("claimant"))
    edits = accept_claims(edits, F.when(F.col("reason").isNull() & F.col("own"), F.lower("email")), "user_id", holders)
    own = F.col("own")
    return edits.select("change_id", "user_id", F.coalesce("reason", F.when(F.col("taken"), "email_taken")).alias("reason"),
                        sets("name", F.col("name")), sets("email", F.col("email"), own),
                        sets("phone", F.when(own, blank_to_null("phone")).otherwise(F.col("phone"))), sets("active", F.col("active"), ~own))


@job
def account_edits(t: Tables, now=DEFAULT_NOW) -> DataFrame:
    """Apply the waiting account edits; one row per edit with the account as it is after all of them."""
    decisions = account_decisions(t).checkpoint()
    accounts = apply_edits(t.accounts, decisions.where("reason is null"), "user_id", ACCOUNT_COLUMNS, now)
    refused = decisions.where("reason is not null").select("change_id", "user_id", "reason")
    version = publish_under_checkpoints(t.spark, {"accounts": accounts, "refused_account_edits": refused})
    after = read_table(t.spark, version, "accounts").select("user_id", *ACCOUNT_COLUMNS)
    return decisions.select("change_id", "user_id", F.col("reason").isNull().alias("accepted"), "reason").join(after, "user_id", "left").select(
        "change_id", "user_id", "accepted", "reason", *ACCOUNT_COLUMNS)


# ---------------------------------------------------------------- students

def student_decisions(t: Tables) -> DataFrame:
    """Each student form with the reason if it is refused, what it sets, and the guardian it names.

    A student number belongs to one student. Class and guardian must exist.
    """
    edits = t.changes.where("kind = 'siswa'").select("change_id", "student_id", *STUDENT_COLUMNS, "guardian_id", "relationship")
    edits = _known(edits, t.students.select("student_id"), "student_id", "_known")
    edits = _known(edits, t.school_classes.select("class_id"), "class_id", "_class")
    edits = _known(edits, t.accounts.where("active and role = 'wali'").select("user_id"), "guardian_id", "_guardian")
    reason = _reason((~F.col("_known"), "unknown_student"),
                     (is_blank("student_no") | is_blank("name") | F.col("birth_date").isNull() | is_blank("gender"), "missing_field"),
                     (F.col("class_id").isNotNull() & ~F.col("_class"), "unknown_class"),
                     (F.col("guardian_id").isNotNull() & ~F.col("_guardian"), "not_an_active_guardian"))
    edits = edits.withColumn("reason", reason)
    holders = t.students.select(F.col("student_no").alias("value"), F.col("student_id").alias("claimant"))
    edits = accept_claims(edits, F.when(F.col("reason").isNull(), F.col("student_no")), "student_id", holders)
    stored = {"gender": reduce(lambda rest, g: F.when(F.col("gender") == g[0], g[1]).otherwise(rest), GENDERS.items(), F.col("gender")),
              "address": blank_to_null("address"), "special_need": blank_to_null("special_need"),
              "active": F.coalesce("active", F.lit(True))}
    return edits.select("change_id", "student_id", F.coalesce("reason", F.when(F.col("taken"), "duplicate_student_no")).alias("reason"),
                        *[sets(c, stored.get(c, F.col(c))) for c in STUDENT_COLUMNS], "guardian_id", blank_to_null("relationship").alias("relationship"))


@job
def update_students(t: Tables, now=DEFAULT_NOW, actor: int = 1) -> DataFrame:
    """Apply the waiting student forms; one row per form with the student as it is after all of them.

    The new students, guardian links and audit rows are published together.
    """
    decisions = student_decisions(t).checkpoint()
    accepted = decisions.where("reason is null")
    students = apply_edits(t.students, accepted, "student_id", STUDENT_COLUMNS, now)
    guardians = accepted.where("guardian_id is not null").select(
        F.col("change_id").alias("seq"), "student_id", F.col("guardian_id").alias("user_id"), "relationship")
    links, _ = apply_guardian_assignments(t, guardians, now)
    audit = accepted.select(F.col("change_id").alias("seq"), F.lit(actor).cast("long").alias("user_id"), F.lit("Update Siswa").alias("action"),
                            F.concat(F.lit("Siswa diperbarui: "), "set_name.value").alias("detail"))
    refused = decisions.where("reason is not null").select("change_id", "student_id", "reason")
    version = publish_under_checkpoints(t.spark, {"students": students, "guardianships": links, "activity_log": with_audit_rows(t, audit, now),
                                                  "refused_student_edits": refused})
    after = read_table(t.spark, version, "students").select("student_id", *STUDENT_COLUMNS)
    last = guardians.groupBy("student_id").agg(F.max_by("user_id", "seq").alias("new_guardian_id"))
    return (decisions.select("change_id", "student_id", F.col("reason").isNull().alias("accepted"), "reason")
            .join(after, "student_id", "left").join(last, "student_id", "left")
            .select("change_id", "student_id", "accepted", "reason", *STUDENT_COLUMNS, "new_guardian_id"))


# ---------------------------------------------------------------- classes

def class_decisions(t: Tables) -> DataFrame:
    """Each class edit with the reason if it is refused, what it sets, and the homeroom teacher it sends."""
    edits = t.changes.where("kind = 'kelas'").select("change_id", "class_id", *CLASS_COLUMNS, "homeroom_sent", "homeroom_teacher_id")
    sent = F.coalesce("homeroom_sent", F.lit(False))
    edits = edits.withColumn("homeroom_sent", sent).withColumn("homeroom_teacher_id", F.when(sent, F.col("homeroom_teacher_id")))
    edits = _known(edits, t.school_classes.select("class_id"), "class_id", "_known")
    edits = _known(edits, t.accounts.where("teacher_id is not null").select("teacher_id"), "homeroom_teacher_id", "_teacher")
    reason = _reason((~F.col("_known"), "unknown_class"), (F.col("homeroom_teacher_id").isNotNull() & ~F.col("_teacher"), "unknown_teacher"))
    return edits.select("change_id", "class_id", reason.alias("reason"), *[sets(c, F.col(c)) for c in CLASS_COLUMNS],
                        "homeroom_sent", "homeroom_teacher_id")


def with_homeroom_teachers(assignments: DataFrame, sent: DataFrame) -> DataFrame:
    """The teacher assignments after edits that each clear a class's homeroom flags and then set one.

    Only the last edit of a class leaves a flag, but all teachers that were named stay assigned.
    """
    last = sent.groupBy("class_id").agg(F.max_by("homeroom_teacher_id", "change_id").alias("_homeroom"), F.lit(True).alias("_sent"))
    named = sent.where("homeroom_teacher_id is not null").groupBy("class_id", F.col("homeroom_teacher_id").alias("teacher_id")).agg(
        F.min("change_id").alias("seq"))
    missing = named.join(assignments, ["class_id", "teacher_id"], "left_anti")
    added = assign_ids(missing, "seq", "id", max_id(assignments, "id")).select("id", "class_id", "teacher_id", F.lit(False).alias("homeroom"))
    flag = F.when(F.col("_sent"), F.col("teacher_id").eqNullSafe(F.col("_homeroom"))).otherwise(F.col("homeroom"))
    return assignments.unionByName(added).join(last, "class_id", "left").withColumn("homeroom", flag).select(*assignments.columns)


@job
def update_classes(t: Tables, now=DEFAULT_NOW) -> DataFrame:
    """Apply the waiting class edits; one row per class with its homeroom teachers after all of them."""
    decisions = class_decisions(t).checkpoint()
    accepted = decisions.where("reason is null")
    version = publish_under_checkpoints(t.spark, {
        "school_classes": apply_edits(t.school_classes, accepted, "class_id", CLASS_COLUMNS, now),
        "class_teachers": with_homeroom_teachers(t.class_teachers, accepted.where("homeroom_sent")),
        "refused_class_edits": decisions.where("reason is not null").select("change_id", "class_id", "reason")})
    flagged = read_table(t.spark, version, "class_teachers").where("homeroom").groupBy("class_id").agg(
        F.array_sort(F.collect_set("teacher_id")).alias("homeroom_teachers"))
    return read_table(t.spark, version, "school_classes").join(flagged, "class_id", "left").select(
        "class_id", *CLASS_COLUMNS, F.coalesce("homeroom_teachers", F.array().cast("array<long>")).alias("homeroom_teachers"))


# ---------------------------------------------------------------- learning plans

def plan_decisions(t: Tables) -> DataFrame:
    """Each plan edit with the reason if it is refused, what it sets, and its goals. Blank fields keep what is stored."""
    edits = t.changes.where("kind = 'rencana'").select("change_id", "plan_id", *PLAN_COLUMNS, "goals")
    edits = _known(edits, t.plans.select("plan_id"), "plan_id", "_known")
    incomplete = F.exists("goals", lambda g: g["id"].isNull() & (g["aspect_id"].isNull() | g["target"].isNull()))
    reason = _reason((~F.col("_known"), "unknown_plan"), (~is_blank("status") & ~F.col("status").isin(*DOMAINS["plans", "status"]), "unknown_status"),
                     (incomplete, "incomplete_goal"))
    return edits.select("change_id", "plan_id", reason.alias("reason"), *[sets(c, F.col(c), ~is_blank(c)) for c in PLAN_COLUMNS], "goals")


def with_goal_edits(plans: DataFrame, edits: DataFrame, now) -> DataFrame:
    """``plans`` after edits (``change_id``, ``plan_id``, ``goals``) of their goals.

    A goal with an id gets target, progress, status and note from the last edit
    that names it, and keeps its aspect; an id that the plan doesn't have is ignored. A goal
    without an id is added under a new one, by default with progress 0 and status 'Belum'.
    """
    at = F.lit(now).cast("timestamp_ntz")
    goals = edits.select("plan_id", "change_id", F.posexplode("goals").alias("_place", "_goal")).select(
        "plan_id", F.struct("change_id", "_place").alias("_order"), "_goal.*")
    last = goals.where("id is not null").groupBy("plan_id", "id").agg(F.max_by(F.struct("target", "progress", "status", "note"), "_order").alias("_edit"))
    last = last.groupBy("plan_id").agg(F.map_from_entries(F.collect_list(F.struct("id", "_edit"))).alias("_edits"))
    new = assign_ids(goals.where("id is null").drop("id"), "_order", "id", max_id(plans.select(F.explode("goals.id").alias("id")), "id"))
    new = new.groupBy("plan_id").agg(F.array_sort(F.collect_list(F.struct(
        "id", "aspect_id", "target", F.coalesce("progress", F.lit(0)).alias("progress"),
        F.coalesce(blank_to_null("status"), F.lit("Belum")).alias("status"), "note", at.alias("updated_at")))).alias("_new"))

    def edited(goal):
        edit = F.try_element_at("_edits", goal["id"])
        changed = goal.withField("updated_at", at)
        for c in ("target", "progress", "status", "note"):
            changed = changed.withField(c, edit[c])
        return F.when(edit.isNotNull(), changed).otherwise(goal)

    none = F.array().cast(plans.schema["goals"].dataType)
    kept = F.transform(F.coalesce("goals", none), edited)
    return plans.join(last, "plan_id", "left").join(new, "plan_id", "left").withColumn(
        "goals", F.concat(kept, F.coalesce("_new", none))).select(*plans.columns)


@job
def patch_plans(t: Tables, now=DEFAULT_NOW) -> DataFrame:
    """Apply the waiting edits of learning plans; one row per edit with the plan as it is after all of them."""
    decisions = plan_decisions(t).checkpoint()
    accepted = decisions.where("reason is null")
    plans = with_goal_edits(apply_edits(t.plans, accepted, "plan_id", PLAN_COLUMNS, now), accepted, now)
    refused = decisions.where("reason is not null").select("change_id", "plan_id", "reason")
    version = publish_under_checkpoints(t.spark, {"plans": plans, "refused_plan_edits": refused})
    after = read_table(t.spark, version, "plans").select("plan_id", *PLAN_COLUMNS, "goals")
    return decisions.select("change_id", "plan_id", F.col("reason").isNull().alias("accepted"), "reason").join(after, "plan_id", "left").select(
        "change_id", "plan_id", "accepted", "reason", *PLAN_COLUMNS, "goals")


# ---------------------------------------------------------------- history

@job
def edit_history(t: Tables) -> DataFrame:
    """Every value that an accepted edit of an account, student or class alters, before and after."""
    sources = [("accounts", "user_id", ACCOUNT_COLUMNS, account_decisions), ("students", "student_id", STUDENT_COLUMNS, student_decisions),
               ("school_classes", "class_id", CLASS_COLUMNS, class_decisions)]
    parts = [altered_values(t.table(name), decide(t).where("reason is null"), key, columns).withColumn("table_name", F.lit(name))
             for name, key, columns, decide in sources]
    return reduce(DataFrame.unionByName, parts).select("change_id", "table_name", "row_id", "column_name", "old_value", "new_value")
