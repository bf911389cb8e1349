"""Loading, validating and persisting the raw tables, and data-quality reports.

``constraint_violations`` checks the integrity rules of the source schema
(required columns, enumerations, ranges, text lengths, primary, unique and
foreign keys) as set-wise anti-joins and grouped counts, one pass per rule.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.periods import month_key
from pantau.functions.text import joined_sorted_distinct
from pantau.plans.job import job
from pantau.sources.schemas import DOMAINS, FACT_DAY_COLUMN, TABLE_NAMES
from pantau.sources.tables import Tables

# Columns every row must fill, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "aspects": ("active", "aspect_id", "code", "description", "name", "weight"),
    "accounts": ("email", "name", "role", "user_id"),
    "school_classes": ("class_id", "level_id", "level_name", "name", "school_year"),
    "class_teachers": ("class_id", "id", "teacher_id"),
    "students": ("birth_date", "gender", "name", "student_id", "student_no"),
    "guardianships": ("link_id", "student_id", "user_id"),
    "assessments": ("aspect_id", "assessment_id", "created_at", "day", "student_id", "teacher_id", "updated_at",
                    "score"),
    "attendance": ("attendance_id", "class_id", "created_at", "day", "status", "student_id"),
    "plans": ("goals", "plan_id", "school_year", "semester", "student_id", "teacher_id"),
    "messages": ("body", "message_id", "recipient_id", "sender_id"),
    "announcements": ("announcement_id", "body", "reads", "sender_id", "title"),
    "activity_log": ("action", "id"),
}

# Longest allowed text, in characters.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("aspects", "name"): 50, ("accounts", "name"): 100, ("accounts", "email"): 100, ("accounts", "phone"): 20,
    ("students", "name"): 100, ("students", "student_no"): 20, ("school_classes", "name"): 20,
    ("announcements", "title"): 200, ("messages", "subject"): 200,
}

# Goal status values of the nested plan goals.
GOAL_STATUSES = ("Belum", "Berjalan", "Tercapai")

# (table, column) -> (parent table, parent column).
FOREIGN_KEYS: dict[tuple[str, str], tuple[str, str]] = {
    ("class_teachers", "class_id"): ("school_classes", "class_id"),
    ("class_teachers", "teacher_id"): ("accounts", "teacher_id"),
    ("students", "class_id"): ("school_classes", "class_id"),
    ("guardianships", "student_id"): ("students", "student_id"),
    ("guardianships", "user_id"): ("accounts", "user_id"),
    ("assessments", "student_id"): ("students", "student_id"),
    ("assessments", "teacher_id"): ("accounts", "teacher_id"),
    ("assessments", "aspect_id"): ("aspects", "aspect_id"),
    ("attendance", "student_id"): ("students", "student_id"),
    ("attendance", "class_id"): ("school_classes", "class_id"),
    ("attendance", "recorded_by"): ("accounts", "user_id"),
    ("plans", "student_id"): ("students", "student_id"),
    ("plans", "teacher_id"): ("accounts", "teacher_id"),
    ("plans", "goals.aspect_id"): ("aspects", "aspect_id"),
    ("messages", "sender_id"): ("accounts", "user_id"),
    ("messages", "recipient_id"): ("accounts", "user_id"),
    ("messages", "student_id"): ("students", "student_id"),
    ("announcements", "sender_id"): ("accounts", "user_id"),
    ("announcements", "class_id"): ("school_classes", "class_id"),
    ("announcements", "reads.user_id"): ("accounts", "user_id"),
    ("activity_log", "user_id"): ("accounts", "user_id"),
}


def _first(t: Tables, name: str) -> str:
    return t.table(name).columns[0]


def _rows(df: DataFrame, table: str, rule: str, column: str, id_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.lit(column).alias("column"),
                     F.col(id_col).cast("long").alias("row_id"))


def _values(t: Tables, table: str, column: str) -> tuple[DataFrame, str]:
    """(row id, value) pairs of a column; nested ``list.field`` columns are exploded."""
    df = t.table(table)
    rid = _first(t, table)
    if "." in column:
        outer, inner = column.split(".", 1)
        exploded = df.select(F.col(rid).alias("_id"), F.explode(outer).alias("_e"))
        return exploded.select("_id", F.col(f"_e.{inner}").alias("_v")), "_id"
    return df.select(F.col(rid).alias("_id"), F.col(column).alias("_v")), "_id"


def _row_rules(t: Tables, table: str) -> DataFrame:
    """Row-level rules of one table (not_null, domain, range, length) checked in a single scan."""
    df, rid = t.table(table), _first(t, table)
    checks: list[F.Column] = []

    def hit(cond: F.Column, rule: str, column: str) -> None:
        checks.append(F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"))))

    for c in REQUIRED.get(table, ()):
        hit(F.col(c).isNull(), "not_null", c)
    for (tab, column), allowed in DOMAINS.items():
        if tab == table:
            hit(F.col(column).isNotNull() & ~F.lower(F.trim(F.col(column))).isin([a.lower() for a in allowed]),
                "domain", column)
    if table == "assessments":
        hit((F.col("score") < 0) | (F.col("score") > 100), "range", "score")
    for (tab, column), limit in MAX_LENGTH.items():
        if tab == table:
            hit(F.char_length(column) > limit, "length", column)
    if table == "plans":
        bad_goal = F.exists(F.coalesce(F.col("goals"), F.array().cast(df.schema["goals"].dataType)),
                            lambda g: g["status"].isNotNull()
                            & ~F.lower(F.trim(g["status"])).isin([a.lower() for a in GOAL_STATUSES]))
        hit(bad_goal, "domain", "goals.status")
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(rid).alias("_id"), F.explode(found).alias("_v"))
            .select(F.lit(table).alias("table"), F.col("_v.rule").alias("rule"), F.col("_v.column").alias("column"),
                    F.col("_id").cast("long").alias("row_id")))


def violation_frames(t: Tables) -> list[DataFrame]:
    parts: list[DataFrame] = [_row_rules(t, table) for table in TABLE_NAMES]
    for table in TABLE_NAMES:
        df, rid = t.table(table), _first(t, table)
        # Rows sharing an id differ when their 64-bit row hashes differ; min and max of a long keep this a
        # hash aggregate with map-side combining, whatever the width of the rows.
        if table == "assessments":
            key = F.xxhash64("student_id", "day", "aspect_id")
        else:
            # A hash skips NULLs; the markers keep (NULL, 'a') apart from ('a', NULL).
            key = F.xxhash64(*[x for c in df.columns for x in (F.col(c), F.col(c).isNull())])
        differing = (df.where(F.col(rid).isNotNull()).groupBy(rid)
                     .agg(F.min(key).alias("_lo"), F.max(key).alias("_hi")).where(F.col("_lo") != F.col("_hi")))
        parts.append(_rows(differing, table, "duplicate_id", rid, rid))
    uniques = [("students", "student_no", F.col("student_no")),
               ("accounts", "email", F.lower(F.trim(F.col("email")))),
               ("class_teachers", "class_id,teacher_id", F.struct("class_id", "teacher_id"))]
    for table, column, key in uniques:
        df, rid = t.table(table), _first(t, table)
        shared = (df.where(key.isNotNull()).groupBy(key.alias("_k"))
                  .agg(F.collect_set(F.col(rid)).alias("_ids")).where(F.size("_ids") > 1)
                  .select(F.explode("_ids").alias("_id")))
        parts.append(_rows(shared, table, "unique", column, "_id"))
    # Every reference of a table is unpivoted in one scan to (parent, value) rows; all references are then
    # checked with a single anti-join against the union of the parents' keys.
    refs: list[DataFrame] = []
    for table in TABLE_NAMES:
        cols = [(c, parent) for (tab, c), parent in FOREIGN_KEYS.items() if tab == table]
        if not cols:
            continue
        df, rid = t.table(table), _first(t, table)
        flat = [(c, p) for c, p in cols if "." not in c]
        if flat:
            items = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(f"{p[0]}.{p[1]}").alias("parent"),
                                       F.col(c).cast("long").alias("value")) for c, p in flat])
            refs.append(df.select(F.lit(table).alias("table"), F.col(rid).cast("long").alias("row_id"),
                                  F.explode(items).alias("r")))
        for c, p in cols:
            if "." in c:
                vals, _ = _values(t, table, c)
                refs.append(vals.select(F.lit(table).alias("table"), F.col("_id").cast("long").alias("row_id"),
                                        F.struct(F.lit(c).alias("column"), F.lit(f"{p[0]}.{p[1]}").alias("parent"),
                                                 F.col("_v").cast("long").alias("value")).alias("r")))
    all_refs = (reduce(DataFrame.unionByName, refs)
                .select("table", "row_id", "r.column", "r.parent", "r.value").where(F.col("value").isNotNull()))
    parents = sorted(set(FOREIGN_KEYS.values()))
    keys = reduce(DataFrame.unionByName, [
        t.table(p).where(F.col(c).isNotNull()).select(F.lit(f"{p}.{c}").alias("parent"), F.col(c).cast("long").alias("value"))
        for p, c in parents]).distinct()
    missing = all_refs.join(keys, ["parent", "value"], "left_anti")
    parts.append(missing.select("table", F.lit("foreign_key").alias("rule"), "column", "row_id"))
    return parts


@job
def constraint_violations(t: Tables) -> DataFrame:
    """Every row breaking an integrity rule: one row per table, rule, column and offending id."""
    return reduce(DataFrame.unionByName, violation_frames(t)).distinct()


def write_violations(t: Tables, path: str) -> str:
    constraint_violations.frame(t).write.mode("errorifexists").parquet(path)
    return path


def validated(t: Tables, table: str, violations: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id has no violation."""
    rid = _first(t, table)
    bad = violations.where(F.col("table") == table).select(F.col("row_id").alias(rid)).distinct()
    return t.table(table).join(bad, rid, "left_anti")


@job
def load_school_tables(t: Tables) -> DataFrame:
    """Per table: rows read and rows after removing exact repeats (the schema is checked on read)."""
    counts = [t.spark.range(1).select(
        F.lit(name).alias("table"),
        t.table(name).select(F.count(F.lit(1))).scalar().cast("long").alias("row_count"),
        t.table(name).distinct().select(F.count(F.lit(1))).scalar().cast("long").alias("distinct_row_count"))
        for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, counts)


def write_typed_copies(t: Tables, folder: str, drop_violations: bool = False) -> dict[str, str]:
    """Persist typed copies of the twelve tables under ``folder`` (a new location).

    Fact tables are partitioned by the month of their day so that period
    filters prune whole files. With ``drop_violations`` the rows listed by
    :func:`constraint_violations` are kept out of the copies.
    """
    violations = constraint_violations.frame(t) if drop_violations else None
    if violations is not None:
        violations = violations.checkpoint()
    written = {}
    for name in TABLE_NAMES:
        df = validated(t, name, violations) if violations is not None else t.table(name)
        path = os.path.join(folder, f"{name}.parquet")
        writer = df.write.mode("errorifexists")
        if name in FACT_DAY_COLUMN:
            df = df.withColumn("month", month_key(FACT_DAY_COLUMN[name]))
            df.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(path)
        else:
            writer.parquet(path)
        written[name] = path
    return written


@job
def duplicate_guardian_links(t: Tables) -> DataFrame:
    """(student, account) pairs linked more than once, with the first, last and primary link ids."""
    g = t.guardianships
    return (g.groupBy("student_id", "user_id")
            .agg(F.count(F.lit(1)).alias("links"), F.min("link_id").alias("first_link_id"),
                 F.max("link_id").alias("last_link_id"),
                 F.max(F.when(F.col("is_primary"), F.col("link_id"))).alias("primary_link_id"),
                 joined_sorted_distinct(F.col("relationship")).alias("relationships"))
            .where(F.col("links") >= 2))
