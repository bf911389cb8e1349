"""Per-student aggregates of the current facts, shared by many reports.

Every report that shows means or attendance counts aggregates the facts to one
row per student *before* joining to students or classes, so joins never
multiply fact rows and the shuffle carries one small row per student.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantau.functions.rounding import mean_rounded
from pantau.functions.text import canonical_status
from pantau.operators.current import current_attendance, current_scores, merge_scores
from pantau.operators.lookups import aspect_lookup
from pantau.sources.schemas import STATUSES
from pantau.sources.tables import Tables

# Aspect codes in their fixed report order; each report column is named after one.
ASPECT_CODES = ("kognitif", "sosial", "motorik", "komunikasi", "bina_diri")


def scores(t: Tables, period=None) -> DataFrame:
    """Current scores without note text: student_id, day, aspect_id, teacher_id, score.

    ``period`` limits the days; since the day is part of the key, filtering the
    raw versions first gives the same rows and lets the scan prune.
    """
    def build(tables: Tables) -> DataFrame:
        raw = tables.fact("assessments", period).where(F.col("score").isNotNull())
        latest = F.max_by(F.struct("teacher_id", "score"), F.struct("updated_at", "score", "assessment_id"))
        return (raw.groupBy("student_id", "day", "aspect_id").agg(latest.alias("_l"))
                .select("student_id", "day", "aspect_id", F.col("_l.teacher_id").alias("teacher_id"),
                        F.col("_l.score").alias("score")))
    return t.derived(f"scores:{period!r}", build)


def full_scores(t: Tables, period=None) -> DataFrame:
    """Current scores with every column of the assessments table."""
    return t.derived(f"full_scores:{period!r}", lambda tables: current_scores(tables.fact("assessments", period)))


def attendance(t: Tables, period=None) -> DataFrame:
    """Current attendance with canonical statuses."""
    return t.derived(f"attendance:{period!r}",
                     lambda tables: current_attendance(tables.fact("attendance", period)))


def statuses(t: Tables, period=None) -> DataFrame:
    """Current attendance status only: student_id, day, status (for reports that count statuses).

    Reads four columns instead of the whole row; remarks can be long text.
    """
    def build(tables: Tables) -> DataFrame:
        raw = tables.fact("attendance", period).select(
            "student_id", "day", "created_at", "attendance_id", canonical_status("status").alias("status"))
        latest = F.max_by(F.col("status"), F.struct("created_at", "attendance_id"))
        return (raw.where(F.col("status").isNotNull()).groupBy("student_id", "day")
                .agg(latest.alias("status")))
    return t.derived(f"statuses:{period!r}", build)


def scores_with_code(t: Tables, sc: DataFrame | None = None) -> DataFrame:
    """Current scores tagged with their aspect code (aspects is a fixed lookup of five rows)."""
    sc = scores(t) if sc is None else sc
    codes = aspect_lookup(t).select("aspect_id", "code")
    return sc.join(codes, "aspect_id", "left")


def aspect_sums(rows: DataFrame, key: str | list[str] = "student_id") -> DataFrame:
    """Per key: score sum and count per aspect code, and over all rows."""
    aggs: list[Column] = []
    for code in ASPECT_CODES:
        hit = F.col("code") == code
        aggs.append(F.sum(F.when(hit, F.col("score").cast("long"))).alias(f"{code}_sum"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"{code}_n"))
    aggs.append(F.sum(F.col("score").cast("long")).alias("all_sum"))
    aggs.append(F.count(F.lit(1)).alias("all_n"))
    return rows.groupBy(key).agg(*aggs)


def rounded_means(prefix_df: DataFrame | None = None, codes=ASPECT_CODES) -> list[Column]:
    """Rounded aspect means from the ``<code>_sum``/``<code>_n`` columns."""
    return [mean_rounded(F.col(f"{c}_sum"), F.col(f"{c}_n")).alias(c) for c in codes]


def status_counts(rows: DataFrame, key: str | list[str] = "student_id") -> DataFrame:
    """Per key: record count and one count per status (lower-case column names)."""
    aggs = [F.count(F.lit(1)).alias("records")]
    aggs += [F.count(F.when(F.col("status") == s, F.lit(1))).alias(s.lower()) for s in STATUSES]
    return rows.groupBy(key).agg(*aggs)


def zero_fill(df: DataFrame, columns) -> DataFrame:
    return df.fillna(0, subset=list(columns))


__all__ = ["ASPECT_CODES", "scores", "full_scores", "attendance", "statuses", "scores_with_code", "aspect_sums",
           "rounded_means", "status_counts", "zero_fill", "merge_scores"]
