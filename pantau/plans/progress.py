"""Development-score reports: recaps, histories, trends and class summaries.

All of them read the *current* score table (one row per student, day and
aspect, last write winning) and aggregate it per student before any join.
Period filters are plain date comparisons so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.bands import aspect_band, class_band_exact
from pantau.functions.periods import (
    DEFAULT_AS_OF, DEFAULT_MONTH, DEFAULT_YEAR, Period, as_date, between_days, month_any_year_period, month_key,
    month_period, months_back, range_period, school_year_bounds, since, since_period,
)
from pantau.functions.rounding import mean_rounded, percent_rounded, round_ratio
from pantau.operators import facts
from pantau.operators.facts import ASPECT_CODES
from pantau.operators.lookups import active_students, aspect_lookup, teacher_accounts
from pantau.plans.job import job
from pantau.sources.tables import Tables

STATUS_COLUMNS = ("hadir", "sakit", "izin", "alpha")


def _aspect_names(t: Tables) -> DataFrame:
    return aspect_lookup(t).select("aspect_id", F.col("name").alias("aspect_name"), "code")


def monthly_student_aggregates(t: Tables, month: int, year: int) -> tuple[DataFrame, DataFrame]:
    """Per student: the month's score sums per aspect code, and the month's status counts.

    Both are keyed by student and joined to the students separately, so each
    keeps its hash partitioning on the student id and no extra shuffle is needed.
    """
    sc = facts.scores_with_code(t, facts.scores(t, month_period(month, year)))
    means = facts.aspect_sums(sc)
    att = facts.status_counts(facts.statuses(t, month_period(month, year)))
    return means, att


def student_recap_rows(t: Tables, month: int, year: int) -> DataFrame:
    """Per active student: rounded percent present, five rounded aspect means and their bands."""
    means, att = monthly_student_aggregates(t, month, year)
    st = active_students(t).select("student_id", "student_no", "name", "class_id")
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    out = st.join(means, "student_id", "left").join(att, "student_id", "left").join(cls, "class_id", "left")
    means = [mean_rounded(f"{c}_sum", f"{c}_n").alias(c) for c in ASPECT_CODES]
    return (out.select("student_id", "student_no", "name", "class_id", "class_name",
                       percent_rounded("hadir", "records").alias("pct_present"), *means)
            .select("*", *[aspect_band(c).alias(f"{c}_band") for c in ASPECT_CODES]))


@job
def student_recap(t: Tables, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flagship monthly recap of every active student, with or without a class.

    Percent present is Hadir over the month's current records (NULL without
    records); each aspect mean is rounded half away from zero and banded
    Baik (>= 80), Cukup (>= 60), Perlu Latihan, or '-' when there is no score.
    """
    return student_recap_rows(t, month, year)


@job
def class_report(t: Tables, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly class report: per active student with a class, aspect means and zero-filled status counts."""
    means, att = monthly_student_aggregates(t, month, year)
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "name", "class_id")
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"), "level_name")
    out = st.join(means, "student_id", "left").join(att, "student_id", "left").join(cls, "class_id", "left")
    means = [mean_rounded(f"{c}_sum", f"{c}_n").alias(c) for c in ASPECT_CODES]
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in STATUS_COLUMNS]
    return out.select("student_id", "name", "class_id", "class_name", "level_name",
                      F.lit(f"{month}/{year}").alias("period"), *means, *counts)


@job
def class_narrative(t: Tables, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR) -> DataFrame:
    """One sentence per class on its month's cognitive results and students needing attention.

    A student's cognitive mean counts as 0 when missing. The class reads
    'peningkatan' when the plain mean of those values is at least 70.
    """
    sc = facts.scores_with_code(t, facts.scores(t, month_period(month, year)))
    kog = facts.aspect_sums(sc).select("student_id", mean_rounded("kognitif_sum", "kognitif_n").alias("k"))
    st = (active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "class_id")
          .join(kog, "student_id", "left").withColumn("k", F.coalesce("k", F.lit(0)).cast("long")))
    per_class = st.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("student_count"), F.sum("k").alias("k_sum"),
        F.count(F.when(F.col("k") < 60, F.lit(1))).alias("needing"))
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    out = cls.join(per_class, "class_id", "left").withColumn(
        "student_count", F.coalesce("student_count", F.lit(0)).cast("long"))
    word = F.when(F.col("k_sum") >= F.col("student_count") * 70, F.lit("peningkatan")).otherwise("perkembangan")
    text = F.when(
        F.col("student_count") > 0,
        F.format_string("Kelas %s menunjukkan %s di aspek kognitif dan komunikasi. %d siswa masih memerlukan "
                        "perhatian lebih.", F.col("class_name"), word, F.col("needing")),
    ).otherwise(F.format_string("Belum ada siswa aktif pada kelas %s untuk periode ini.", F.col("class_name")))
    return out.select("class_id", "class_name", "student_count", text.alias("narrative"))


@job
def assessment_history(t: Tables, school_year: str | None = None) -> DataFrame:
    """Every current score with aspect and teacher names, optionally within one school year."""
    period = range_period(*school_year_bounds(school_year)) if school_year else None
    sc = facts.full_scores(t, period)
    names = teacher_accounts(t).select("teacher_id", "teacher_name")
    return (sc.join(_aspect_names(t), "aspect_id", "left").join(names, "teacher_id", "left")
            .select("assessment_id", "student_id", "day", "aspect_id", "aspect_name", "score", "note",
                    "teacher_id", "teacher_name"))


@job
def monthly_progress(t: Tables, as_of=DEFAULT_AS_OF, months: int = 5) -> DataFrame:
    """Per student, month and aspect: mean score to one place since ``months`` calendar months ago."""
    months = max(1, min(12, int(months)))
    start = months_back(as_of, months)
    sc = facts.scores(t, Period(start, None))
    agg = (sc.groupBy("student_id", month_key("day").alias("month_key"), "aspect_id")
           .agg(F.sum(F.col("score").cast("long")).alias("s"), F.count(F.lit(1)).alias("n"),
                F.min("day").alias("any_day")))
    return (agg.join(_aspect_names(t), "aspect_id", "left")
            .select("student_id", "month_key", F.date_format("any_day", "MMM").alias("month_label"),
                    "aspect_id", "aspect_name", "code", round_ratio("s", "n", 1).alias("mean")))


@job
def progress_trend(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student and active aspect: last-30-day mean against the 30 days before, with a trend label."""
    a = as_date(as_of)
    sc = facts.scores(t, since_period(a, 60))
    recent = since("day", a, 30)
    previous = between_days("day", a, 60, 30)
    agg = sc.groupBy("student_id", "aspect_id").agg(
        F.sum(F.when(recent, F.col("score").cast("long"))).alias("rs"), F.count(F.when(recent, 1)).alias("rn"),
        F.sum(F.when(previous, F.col("score").cast("long"))).alias("ps"), F.count(F.when(previous, 1)).alias("pn"))
    # Every student is paired with each active aspect: the aspect lookup (a handful of rows) is
    # evaluated once as a scalar subquery and exploded per student, with no join.
    active = t.aspects.where(F.col("active")).select(F.collect_list(F.struct(
        "aspect_id", F.col("name").alias("aspect_name"), "code")).alias("a")).scalar()
    grid = t.students.select("student_id", F.explode(active).alias("_a")).select("student_id", "_a.*")
    out = grid.join(agg, ["student_id", "aspect_id"], "left").select(
        "student_id", "aspect_id", "aspect_name", "code",
        round_ratio("rs", "rn", 1).alias("recent"), round_ratio("ps", "pn", 1).alias("previous"))
    trend = (F.when(F.col("recent").isNull() | F.col("previous").isNull(), F.lit("Belum ada data"))
             .when(F.col("recent") > F.col("previous"), "Naik").when(F.col("recent") < F.col("previous"), "Lambat")
             .otherwise("Stabil"))
    return out.withColumn("trend", trend)


@job
def class_progress_recap(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active student with a class: 30-day aspect means and overall mean, and this month's counts in any year."""
    a = as_date(as_of)
    sc = facts.scores_with_code(t, facts.scores(t, since_period(a, 30)))
    means = facts.aspect_sums(sc)
    att = facts.status_counts(facts.statuses(t, month_any_year_period(a.month)))
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "name", "class_id")
    out = st.join(means, "student_id", "left").join(att, "student_id", "left")
    return out.select("student_id", "name", "class_id",
                      *[mean_rounded(f"{c}_sum", f"{c}_n").alias(c) for c in ASPECT_CODES],
                      mean_rounded("all_sum", "all_n").alias("mean_all"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in STATUS_COLUMNS])


@job
def school_recap(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active class: students, percent present, aspect means and overall mean with a class band.

    The figures equal those of joining every score row of the period to every
    attendance row of the student and averaging, which weighs each student's
    scores by their attendance rows and vice versa. Here the same sums are
    formed from one pre-aggregated row per student, so nothing is multiplied:
    with ``w = max(a, 1)``, mean = sum(s*w) / sum(p*w) and
    percent present = 100 * sum(h*max(p, 1)) / sum(max(p, 1)*w).
    """
    a = as_date(as_of)
    codes = ASPECT_CODES[:4]
    sc = facts.scores_with_code(t, facts.scores(t, since_period(a, 30)))
    means = facts.aspect_sums(sc)
    att = facts.status_counts(facts.statuses(t, month_any_year_period(a.month)))
    st = (active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "class_id")
          .join(means, "student_id", "left").join(att, "student_id", "left"))
    w = F.greatest(F.coalesce(F.col("records"), F.lit(0)), F.lit(1))
    p1 = F.greatest(F.coalesce(F.col("all_n"), F.lit(0)), F.lit(1))
    aggs = [F.count(F.lit(1)).alias("student_count"),
            F.sum(F.coalesce(F.col("hadir"), F.lit(0)) * p1).alias("h_w"), F.sum(p1 * w).alias("d_w"),
            F.sum(F.coalesce(F.col("all_sum"), F.lit(0)) * w).alias("s_w"),
            F.sum(F.coalesce(F.col("all_n"), F.lit(0)) * w).alias("p_w")]
    for c in codes:
        aggs.append(F.sum(F.coalesce(F.col(f"{c}_sum"), F.lit(0)) * w).alias(f"{c}_sw"))
        aggs.append(F.sum(F.coalesce(F.col(f"{c}_n"), F.lit(0)) * w).alias(f"{c}_pw"))
    per_class = st.groupBy("class_id").agg(*aggs)
    cls = t.school_classes.where(F.col("active")).select("class_id", F.col("name").alias("class_name"))
    out = cls.join(per_class, "class_id", "left")
    return out.select(
        "class_id", "class_name", F.coalesce("student_count", F.lit(0)).cast("long").alias("student_count"),
        F.coalesce(percent_rounded("h_w", "d_w"), F.lit(0)).cast("long").alias("pct_present"),
        *[mean_rounded(f"{c}_sw", f"{c}_pw").alias(c) for c in codes],
        mean_rounded("s_w", "p_w").alias("mean_all"),
        class_band_exact("s_w", "p_w").alias("band"))


@job
def score_corrections(t: Tables) -> DataFrame:
    """Keys whose score was submitted in two or more versions, with first and current scores."""
    raw = t.assessments.where(F.col("score").isNotNull())
    # A set, so repeated copies of a version collapse already in the map-side partial aggregate.
    versions = F.collect_set(F.struct("updated_at", "score"))
    agg = (raw.groupBy("student_id", "day", "aspect_id").agg(versions.alias("v"))
           .where(F.size("v") >= 2))
    first, last = F.array_min("v"), F.array_max("v")
    return agg.select("student_id", "day", "aspect_id", F.size("v").cast("long").alias("versions"),
                      first["score"].alias("first_score"), last["score"].alias("current_score"),
                      first["updated_at"].alias("first_at"), last["updated_at"].alias("last_at"),
                      (first["score"] != last["score"]).alias("changed"))


@job
def teacher_monthly_entries(t: Tables) -> DataFrame:
    """Per teacher and month over the whole history: entries, students scored, active days and mean score."""
    sc = facts.scores(t).withColumn("month", month_key("day"))
    agg = sc.groupBy("teacher_id", "month").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("student_id").alias("students"),
        F.countDistinct("day").alias("active_days"), F.sum(F.col("score").cast("long")).alias("s"))
    names = teacher_accounts(t).select("teacher_id", "teacher_name")
    return agg.join(names, "teacher_id", "left").select(
        "teacher_id", "month", "teacher_name", "entries", "students", "active_days",
        mean_rounded("s", "entries").alias("mean_score"))


@job
def daily_input_coverage(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active class and weekday of the last four weeks: active students and how many got any score."""
    a = as_date(as_of)
    start = a - dt.timedelta(days=27)
    days = [start + dt.timedelta(days=i) for i in range(28)]
    weekdays = [d for d in days if d.weekday() < 5]
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "class_id")
    active_cls = t.school_classes.where(F.col("active")).select("class_id")
    sizes = st.join(active_cls, "class_id", "left_semi").groupBy("class_id").agg(
        F.count(F.lit(1)).alias("active_students"))
    grid = sizes.select("class_id", "active_students",
                        F.explode(F.array(*[F.lit(d) for d in weekdays])).alias("day"))
    scored_keys = (facts.scores(t, range_period(start, a))
                   .select("student_id", "day").distinct())
    scored = (scored_keys.join(st, "student_id").groupBy("class_id", "day")
              .agg(F.count(F.lit(1)).alias("scored")))
    out = grid.join(scored, ["class_id", "day"], "left").withColumn(
        "scored", F.coalesce("scored", F.lit(0)).cast("long"))
    return out.select("class_id", "day", "active_students", "scored",
                      percent_rounded("scored", "active_students").alias("pct"))


@job
def latest_notes(t: Tables, k: int = 5) -> DataFrame:
    """Per student, the ``k`` newest non-empty teacher notes with aspect and teacher names."""
    from pyspark.sql import Window

    sc = facts.full_scores(t).where(F.col("note").isNotNull() & (F.col("note") != ""))
    w = Window.partitionBy("student_id").orderBy(F.col("day").desc(), F.col("assessment_id").desc())
    top = sc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = teacher_accounts(t).select("teacher_id", "teacher_name")
    return (top.join(_aspect_names(t), "aspect_id", "left").join(names, "teacher_id", "left")
            .select("student_id", F.col("rank").cast("int").alias("rank"), "assessment_id", "day",
                    "aspect_name", "teacher_name", "note"))


@job
def current_assessments(t: Tables) -> DataFrame:
    """The current score table: one row per student, day and aspect, last write winning."""
    return facts.full_scores(t)


@job
def score_quarantine(t: Tables) -> DataFrame:
    """Raw score rows whose aspect or student does not exist, with the reason (kept out of the merged table)."""
    raw = t.assessments
    known_aspect = t.aspects.select("aspect_id").distinct().withColumn("_aspect_ok", F.lit(True))
    known_student = t.students.select("student_id").distinct().withColumn("_student_ok", F.lit(True))
    j = raw.join(known_aspect, "aspect_id", "left").join(known_student, "student_id", "left")
    reason = (F.when(F.col("_aspect_ok").isNull(), F.lit("unknown_aspect"))
              .when(F.col("_student_ok").isNull(), F.lit("unknown_student")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def write_current_assessments(t: Tables, path: str, quarantine_path: str) -> tuple[str, str]:
    """Write the merged score table (partitioned by month) to a new location, quarantining orphan rows."""
    from pantau.operators.current import current_scores
    from pantau.sources.sinks import write_by_month

    bad = score_quarantine.frame(t)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    clean = t.assessments.join(bad.select("assessment_id", "student_id", "day", "aspect_id").distinct(),
                               ["assessment_id", "student_id", "day", "aspect_id"], "left_anti")
    write_by_month(current_scores(clean), path)
    return path, quarantine_path


def write_student_recap(t: Tables, path: str, json_path: str | None = None, month: int = DEFAULT_MONTH,
                        year: int = DEFAULT_YEAR) -> str:
    """Write the monthly recap partitioned by class, and optionally export it as nested JSON per class."""
    from pantau.sources.sinks import export_nested_json, write_partitioned

    recap = student_recap_rows(t, month, year)
    write_partitioned(recap, path, "class_id")
    if json_path:
        export_nested_json(recap, json_path, "class_id", items="students")
    return path
