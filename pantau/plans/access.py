"""Who may see whom: row scoping and the relationships between accounts.

Teachers see the students of their assigned classes, guardians their linked
children, the administrator and the principal everyone. Unknown or inactive
accounts see nothing, and a teacher account without a teacher profile sees no
student (scoping fails closed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.operators.pairs import spread_product
from pantau.plans.job import job
from pantau.sources.tables import Tables


def visibility_pairs(t: Tables) -> DataFrame:
    """Distinct (viewer_id, student_id) pairs each active account may see."""
    def build(tables: Tables) -> DataFrame:
        acc = tables.accounts.where(F.col("active"))
        students = tables.students.select("student_id", "class_id")
        everyone = acc.where(F.col("role").isin("admin", "kepsek")).select(F.col("user_id").alias("viewer_id"))
        # Both sides are distinct before they are paired, so the product itself needs no further shuffle.
        all_pairs = spread_product(everyone.distinct(), students.select("student_id").distinct(), "viewer_id", "student_id")
        teachers = (acc.where((F.col("role") == "guru") & F.col("teacher_id").isNotNull())
                    .select(F.col("user_id").alias("viewer_id"), "teacher_id"))
        taught_classes = (teachers.join(tables.class_teachers.select("teacher_id", "class_id"), "teacher_id")
                          .select("viewer_id", "class_id").distinct())
        taught = taught_classes.join(students.where(F.col("class_id").isNotNull()), "class_id").select(
            "viewer_id", "student_id")
        guardians = acc.where(F.col("role") == "wali").select(F.col("user_id").alias("viewer_id"))
        linked = (tables.guardianships.select(F.col("user_id").alias("viewer_id"), "student_id")
                  .join(guardians, "viewer_id", "left_semi"))
        return all_pairs.unionByName(taught.unionByName(linked).distinct())
    return t.derived("visibility", build)


@job
def student_visibility(t: Tables) -> DataFrame:
    """For every active account, the students it may see (one row per pair)."""
    return visibility_pairs(t)


def teacher_guardian_links(t: Tables) -> DataFrame:
    """Distinct teacher and guardian accounts connected through a child in a class the teacher is assigned to."""
    def build(tables: Tables) -> DataFrame:
        teachers = (tables.accounts.where(F.col("teacher_id").isNotNull())
                    .select(F.col("user_id").alias("teacher_user_id"), "teacher_id"))
        class_teacher = (tables.class_teachers.select("class_id", "teacher_id").join(teachers, "teacher_id")
                         .select("class_id", "teacher_user_id").distinct())
        class_guardian = (tables.students.where(F.col("class_id").isNotNull()).select("student_id", "class_id")
                          .join(tables.guardianships.select("student_id", F.col("user_id").alias("guardian_user_id")),
                                "student_id")
                          .select("class_id", "guardian_user_id").distinct())
        return class_teacher.join(class_guardian, "class_id").select("teacher_user_id", "guardian_user_id").distinct()
    return t.derived("teacher_guardian_pairs", build)


@job
def teacher_guardian_pairs(t: Tables) -> DataFrame:
    """Teacher and guardian accounts that share a child in one of the teacher's classes."""
    return teacher_guardian_links(t)


def first_children(t: Tables) -> DataFrame:
    """Per guardian account, the active child with the lowest link id (the primary flag is ignored)."""
    def build(tables: Tables) -> DataFrame:
        st = tables.students.where(F.col("active")).select("student_id", F.col("name").alias("student_name"),
                                                           "class_id")
        links = tables.guardianships.join(st.select("student_id"), "student_id", "left_semi")
        first = (links.groupBy("user_id")
                 .agg(F.min_by(F.struct("link_id", "student_id", "relationship"), F.col("link_id")).alias("_f"))
                 .select("user_id", "_f.link_id", "_f.student_id", "_f.relationship"))
        cls = tables.school_classes.select("class_id", F.col("name").alias("class_name"))
        return (first.join(st, "student_id", "left").join(cls, "class_id", "left")
                .select("user_id", "link_id", "student_id", "student_name", "class_id", "class_name",
                        "relationship"))
    return t.derived("first_children", build)


@job
def primary_child(t: Tables) -> DataFrame:
    """Per guardian, the one child the school treats as first."""
    return first_children(t)


@job
def user_profiles(t: Tables) -> DataFrame:
    """Every account with its teacher fields and, for guardians, their first child."""
    child = first_children(t).select(
        "user_id", F.col("student_id").alias("child_id"), F.col("student_name").alias("child_name"),
        F.col("class_name").alias("child_class_name"), "relationship")
    acc = t.accounts.select("user_id", "name", "email", "role", "phone", "photo", "last_login", "teacher_id",
                            "staff_no", "specialty")
    out = acc.join(child, "user_id", "left")
    is_wali = F.col("role") == "wali"
    return out.select(*acc.columns, *[F.when(is_wali, F.col(c)).alias(c)
                                      for c in ("child_id", "child_name", "child_class_name", "relationship")])


@job
def student_recap_scoped(t: Tables, month: int = 3, year: int = 2025) -> DataFrame:
    """The monthly recap as each active account may see it, for all accounts at once."""
    from pantau.plans.progress import student_recap_rows

    recap = student_recap_rows(t, month, year).drop("student_no", "name", "class_name")
    return visibility_pairs(t).join(recap, "student_id").select(
        "viewer_id", "student_id", "class_id", "pct_present", "kognitif", "sosial", "motorik", "komunikasi",
        "bina_diri", "kognitif_band", "sosial_band", "motorik_band", "komunikasi_band", "bina_diri_band")


def scope_students(df: DataFrame, t: Tables, viewer_id: int, key: str = "student_id") -> DataFrame:
    """Keep the rows of ``df`` about students the given account may see."""
    seen = visibility_pairs(t).where(F.col("viewer_id") == F.lit(viewer_id)).select(
        F.col("student_id").alias(key))
    return df.join(seen, key, "left_semi")
