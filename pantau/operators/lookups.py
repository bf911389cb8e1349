"""Small keyed lookups joined into many reports.

Each lookup is reduced to one row per key before it is joined, so a repeated
key in the source can never multiply the rows of a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.sources.tables import Tables


def teacher_accounts(t: Tables) -> DataFrame:
    """One row per teacher_id: the holding account's user_id, name, active flag and specialty."""
    def build(tables: Tables) -> DataFrame:
        acc = tables.accounts.where(F.col("teacher_id").isNotNull())
        pick = F.min_by(F.struct("user_id", "name", "active", "specialty"), F.col("user_id"))
        return (acc.groupBy("teacher_id").agg(pick.alias("_a"))
                .select("teacher_id", F.col("_a.user_id").alias("teacher_user_id"),
                        F.col("_a.name").alias("teacher_name"), F.col("_a.active").alias("teacher_active"),
                        F.col("_a.specialty").alias("teacher_specialty")))
    return t.derived("teacher_accounts", build)


def account_names(t: Tables, prefix: str) -> DataFrame:
    """``user_id`` renamed to ``<prefix>_id`` with the account's name and role."""
    return t.accounts.select(F.col("user_id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"),
                             F.col("role").alias(f"{prefix}_role"))


def class_names(t: Tables) -> DataFrame:
    return t.school_classes.select("class_id", F.col("name").alias("class_name"), "level_name", "school_year",
                                   F.col("active").alias("class_active"))


def active_students(t: Tables) -> DataFrame:
    return t.students.where(F.col("active"))


def class_sizes(t: Tables) -> DataFrame:
    """Active students per class (classes without active students are absent)."""
    return (active_students(t).where(F.col("class_id").isNotNull())
            .groupBy("class_id").agg(F.count(F.lit(1)).alias("student_count")))


def primary_guardian(t: Tables) -> DataFrame:
    """Per student, the account on its is_primary link with the lowest link_id."""
    def build(tables: Tables) -> DataFrame:
        links = tables.guardianships.where(F.col("is_primary"))
        first = (links.groupBy("student_id")
                 .agg(F.min_by(F.col("user_id"), F.col("link_id")).alias("guardian_id")))
        acc = tables.accounts.select(F.col("user_id").alias("guardian_id"), F.col("name").alias("guardian_name"),
                                     F.col("phone").alias("guardian_phone"), F.col("email").alias("guardian_email"))
        return first.join(acc, "guardian_id", "left")
    return t.derived("primary_guardian", build)


def kepsek_recipient(t: Tables) -> DataFrame:
    """One row holding the lowest principal account id (no row if there is no principal)."""
    return (t.accounts.where(F.col("role") == "kepsek")
            .agg(F.min("user_id").alias("recipient_id")).where(F.col("recipient_id").isNotNull()))


def aspect_lookup(t: Tables) -> DataFrame:
    """The aspects table; how it is joined is left to adaptive execution, which knows its size."""
    return t.aspects
