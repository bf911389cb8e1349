"""Rosters and staff lists: students, classes, accounts and teacher workloads."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.bands import teacher_band_exact
from pantau.functions.periods import (
    DEFAULT_AS_OF, DEFAULT_MONTH, DEFAULT_YEAR, as_date, day_period, month_period, since_period,
)
from pantau.functions.rounding import mean_rounded, percent_rounded
from pantau.functions.text import joined_sorted_distinct
from pantau.operators import facts
from pantau.operators.lookups import active_students, class_sizes, primary_guardian, teacher_accounts
from pantau.plans.job import job
from pantau.sources.schemas import STATUSES
from pantau.sources.tables import Tables


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


@job
def student_roster(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every student with class, primary guardian and unexcused absences over the last 30 days."""
    alpha = (facts.statuses(t, since_period(as_of, 30)).where(F.col("status") == "Alpha")
             .groupBy("student_id").agg(F.count(F.lit(1)).alias("alpha_30")))
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"), "school_year")
    out = (t.students.select("student_id", "student_no", "name", "class_id", "active")
           .join(cls, "class_id", "left")
           .join(primary_guardian(t).select("student_id", "guardian_name"), "student_id", "left")
           .join(alpha, "student_id", "left"))
    return out.select("student_id", "student_no", "name", "class_id", "class_name", "school_year", "active",
                      "guardian_name", _zero("alpha_30"))


@job
def student_profiles(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Detail page of every student: class, guardian contact, this month's mean per aspect and status counts."""
    a = as_date(as_of)
    month_scores = facts.scores(t, month_period(a.month, a.year))
    per_aspect = (month_scores.groupBy("student_id", "aspect_id")
                  .agg(F.sum(F.col("score").cast("long")).alias("s"), F.count(F.lit(1)).alias("n"))
                  .select("student_id", "aspect_id", mean_rounded("s", "n").alias("mean")))
    mean_maps = per_aspect.groupBy("student_id").agg(
        F.map_from_entries(F.collect_list(F.struct("aspect_id", "mean"))).alias("means"))
    # The aspect list is a lookup of a handful of rows, evaluated once as a scalar subquery.
    ordered = t.aspects.select(F.array_sort(F.collect_list(F.struct(
        (-F.col("weight")).alias("w"), "aspect_id", "name", "code"))).alias("aspect_list")).scalar()
    aspects_col = F.transform(F.col("aspect_list"), lambda x: F.struct(
        x["aspect_id"].alias("aspect_id"), x["name"].alias("name"), x["code"].alias("code"),
        F.try_element_at(F.coalesce(F.col("means"), F.create_map().cast("map<bigint,bigint>")),
                         x["aspect_id"]).alias("mean")))
    counts = facts.status_counts(facts.statuses(t, month_period(a.month, a.year)))
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"), "school_year", "level_name")
    out = (t.students.select("student_id", "name", "class_id")
           .join(cls, "class_id", "left")
           .join(primary_guardian(t), "student_id", "left")
           .join(mean_maps, "student_id", "left")
           .join(counts, "student_id", "left")
           .withColumn("aspect_list", ordered))
    att_items = F.array(*[F.struct(F.lit(s).alias("status"), F.coalesce(F.col(s.lower()), F.lit(0))
                                   .cast("long").alias("count")) for s in STATUSES])
    return out.select("student_id", "name", "class_name", "school_year", "level_name", "guardian_name",
                      "guardian_phone", "guardian_email", aspects_col.alias("aspects"),
                      F.filter(att_items, lambda x: x["count"] > 0).alias("attendance"))


def _homerooms(t: Tables) -> DataFrame:
    names = teacher_accounts(t).select("teacher_id", "teacher_name")
    return (t.class_teachers.where(F.col("homeroom")).groupBy("class_id")
            .agg(F.min("teacher_id").alias("homeroom_teacher_id"))
            .join(names.withColumnRenamed("teacher_id", "homeroom_teacher_id"), "homeroom_teacher_id", "left")
            .withColumnRenamed("teacher_name", "homeroom_name"))


@job
def class_roster(t: Tables) -> DataFrame:
    """Every class with level, active student count and its homeroom teacher."""
    out = t.school_classes.join(class_sizes(t), "class_id", "left").join(_homerooms(t), "class_id", "left")
    return out.select("class_id", "name", "level_id", "level_name", "school_year", "capacity", "active",
                      _zero("student_count"), "homeroom_teacher_id", "homeroom_name")


@job
def class_details(t: Tables) -> DataFrame:
    """Per class, its active students and all assigned teachers as nested lists ordered by name."""
    st = (active_students(t).where(F.col("class_id").isNotNull())
          .groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct(
              F.lower("name").alias("k"), "student_id", "name"))).alias("st")))
    names = teacher_accounts(t).select("teacher_id", F.col("teacher_name").alias("name"))
    te = (t.class_teachers.join(names, "teacher_id", "left")
          .groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct(
              F.lower("name").alias("k"), "teacher_id", "name", "homeroom"))).alias("te")))
    out = t.school_classes.join(st, "class_id", "left").join(te, "class_id", "left")
    empty = F.array()
    students = F.transform(F.coalesce("st", empty.cast("array<struct<k:string,student_id:bigint,name:string>>")),
                           lambda x: F.struct(x["student_id"].alias("student_id"), x["name"].alias("name")))
    teachers = F.transform(
        F.coalesce("te", empty.cast("array<struct<k:string,teacher_id:bigint,name:string,homeroom:boolean>>")),
        lambda x: F.struct(x["teacher_id"].alias("teacher_id"), x["name"].alias("name"),
                           x["homeroom"].alias("homeroom")))
    return out.select("class_id", "name", "level_name", "school_year", students.alias("students"),
                      teachers.alias("teachers"))


def _teacher_class_names(t: Tables) -> DataFrame:
    """Per teacher_id: distinct assigned class names (binary order, ', ') and distinct class count."""
    def build(tables: Tables) -> DataFrame:
        cls = tables.school_classes.select("class_id", F.col("name").alias("class_name"))
        return (tables.class_teachers.join(cls, "class_id", "left").groupBy("teacher_id")
                .agg(joined_sorted_distinct(F.col("class_name")).alias("class_names"),
                     F.countDistinct("class_id").alias("class_count")))
    return t.derived("teacher_class_names", build)


@job
def user_directory(t: Tables) -> DataFrame:
    """Account directory with teacher fields and the names of each teacher's classes."""
    names = _teacher_class_names(t).select("teacher_id", "class_names")
    out = t.accounts.join(names, "teacher_id", "left")
    return out.select("user_id", "name", "email", "role", "phone", "active", "last_login", "login_ip",
                      "teacher_id", "staff_no", "specialty", "class_names")


def _teacher_students(t: Tables, active_only: bool) -> DataFrame:
    """Per teacher_id: distinct students whose class is one of the teacher's assigned classes."""
    st = t.students.where(F.col("class_id").isNotNull())
    if active_only:
        st = st.where(F.col("active"))
    pairs = t.class_teachers.select("teacher_id", "class_id").distinct()
    return (pairs.join(st.select("class_id", "student_id"), "class_id")
            .select("teacher_id", "student_id").distinct())


@job
def teacher_workload(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per teacher: assigned classes, today's score entries and students in those classes."""
    a = as_date(as_of)
    entries = (facts.scores(t, day_period(a)).groupBy("teacher_id")
               .agg(F.count(F.lit(1)).alias("entries_today")))
    students = _teacher_students(t, active_only=False).groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("student_count"))
    out = (t.accounts.where(F.col("teacher_id").isNotNull()).select("user_id", "teacher_id", "name")
           .join(_teacher_class_names(t), "teacher_id", "left").join(entries, "teacher_id", "left")
           .join(students, "teacher_id", "left"))
    return out.select("user_id", "teacher_id", "name", "class_names", _zero("class_count"),
                      _zero("entries_today"), _zero("student_count"))


def unread_counts(t: Tables) -> DataFrame:
    """Unread messages per recipient account."""
    return (t.messages.where(F.col("is_read") == F.lit(False)).groupBy("recipient_id")
            .agg(F.count(F.lit(1)).alias("unread")))


@job
def teacher_classes(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per teacher and active assigned class: level, homeroom flag, students, today's entries there, unread."""
    a = as_date(as_of)
    cls = t.school_classes.where(F.col("active")).select("class_id", F.col("name").alias("class_name"),
                                                          "level_name", "school_year")
    today = (facts.scores(t, day_period(a)).select("teacher_id", "student_id")
             .join(t.students.select("student_id", "class_id"), "student_id")
             .groupBy("teacher_id", "class_id").agg(F.count(F.lit(1)).alias("entries_today")))
    users = teacher_accounts(t).select("teacher_id", F.col("teacher_user_id").alias("recipient_id"))
    unread = users.join(unread_counts(t), "recipient_id").select("teacher_id", F.col("unread").alias(
        "unread_messages"))
    out = (t.class_teachers.select("teacher_id", "class_id", "homeroom").join(cls, "class_id")
           .join(class_sizes(t), "class_id", "left").join(today, ["teacher_id", "class_id"], "left")
           .join(unread, "teacher_id", "left"))
    return out.select("teacher_id", "class_id", "class_name", "level_name", "school_year", "homeroom",
                      _zero("student_count"), _zero("entries_today"), _zero("unread_messages"))


@job
def teacher_performance(t: Tables, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly entries per teacher against a quota of five per active student in their classes, with a band."""
    entries = (facts.scores(t, month_period(month, year)).groupBy("teacher_id")
               .agg(F.count(F.lit(1)).alias("entries"), F.max("day").alias("last_entry")))
    students = _teacher_students(t, active_only=True).groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("students"))
    out = (t.accounts.where(F.col("teacher_id").isNotNull()).select("user_id", "teacher_id", "name")
           .join(_teacher_class_names(t).select("teacher_id", "class_names"), "teacher_id", "left")
           .join(entries, "teacher_id", "left").join(students, "teacher_id", "left")
           .select("user_id", "teacher_id", "name", "class_names", _zero("entries"), _zero("students"),
                   "last_entry"))
    return out.select("user_id", "teacher_id", "name", "class_names", "entries", "students",
                      percent_rounded("entries", F.col("students") * 5).alias("pct"), "last_entry",
                      teacher_band_exact("entries", F.col("students") * 5).alias("band"))


@job
def class_capacity_check(t: Tables) -> DataFrame:
    """Active classes holding more active students than their stored capacity (NULL capacity counts as 10)."""
    cap = F.coalesce(F.col("capacity"), F.lit(10)).cast("int")
    out = (t.school_classes.where(F.col("active")).join(class_sizes(t), "class_id")
           .select("class_id", F.col("name").alias("class_name"), "school_year", cap.alias("capacity"),
                   F.col("student_count").alias("students")))
    return out.where(F.col("students") > F.col("capacity")).withColumn(
        "over", (F.col("students") - F.col("capacity")).cast("long"))


__all__ = ["student_roster", "student_profiles", "class_roster", "class_details", "user_directory",
           "teacher_workload", "teacher_classes", "teacher_performance", "class_capacity_check",
           "unread_counts"]


def _lists(rows: DataFrame, name: str, *fields) -> DataFrame:
    """Per student the list ``name`` of structs, ordered by their first fields."""
    return rows.groupBy("student_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


@job
def student_dossier(t: Tables) -> DataFrame:
    """Each student's whole record in one nested row, for transfers and archives.

    Holds the profile, every guardian link, all current scores and attendance
    records and the learning plans; a list without entries is empty.
    """
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    links = t.guardianships.join(t.accounts.select("user_id", "name"), "user_id", "left")
    lists = {
        "guardians": _lists(links, "guardians", "link_id", "user_id", "name", "relationship", "is_primary"),
        "scores": _lists(facts.full_scores(t), "scores", "day", "aspect_id", "score", "note", "teacher_id"),
        "attendance": _lists(facts.attendance(t), "attendance", "day", "status", "remark", "class_id"),
        "plans": _lists(t.plans, "plans", "plan_id", "school_year", "semester", "status", "target_main",
                        F.coalesce(F.size("goals"), F.lit(0)).alias("goal_count")),
    }
    out = t.students.join(cls, "class_id", "left")
    for rows in lists.values():
        out = out.join(rows, "student_id", "left")
    return out.select("student_id", "student_no", "name", "birth_date", "gender", "special_need", "active",
                      "class_name", *[F.coalesce(F.col(c), F.array().cast(rows.schema[c].dataType)).alias(c)
                                      for c, rows in lists.items()])


def write_student_dossiers(t: Tables, path: str) -> str:
    """Write the dossiers as JSON lines, one student each, to ``path`` (a new location)."""
    student_dossier(t).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
