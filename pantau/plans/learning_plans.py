"""Individual learning plans: details, attainment, goal lists and layout upgrades.

Goals are stored nested in each plan. Reports that need one row per goal
explode the list with its position; reports that count goals use array
functions on the row itself, so no shuffle is needed for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.text import is_blank
from pantau.operators import facts
from pantau.operators.lookups import teacher_accounts
from pantau.plans.job import job
from pantau.sources.tables import Tables

PLAN_COLUMNS = ("plan_id", "student_id", "teacher_id", "semester", "school_year", "strengths", "barriers",
                "target_main", "target_academic", "target_motor", "target_communication", "target_self_care",
                "status", "created_at", "updated_at", "goals")


def upgraded(plans: DataFrame) -> DataFrame:
    """Plans in the current layout.

    A NULL or empty communication target takes the legacy social target, and
    a NULL or empty self-care target the legacy behaviour target. Older files
    without the legacy columns are accepted as they are.
    """
    cols = set(plans.columns)
    out = plans
    for target, legacy in (("target_communication", "target_social"), ("target_self_care", "target_behavior")):
        if legacy in cols:
            out = out.withColumn(target, F.when(is_blank(target), F.col(legacy)).otherwise(F.col(target)))
    return out.select(*[c for c in PLAN_COLUMNS if c in out.columns])


@job
def upgrade_plan_layout(t: Tables) -> DataFrame:
    """Every plan in the current layout, legacy targets folded into the new columns."""
    return upgraded(t.plans)


def write_upgraded_plans(t: Tables, path: str) -> str:
    """Write plans in the current layout to ``path`` (a new location)."""
    upgraded(t.plans).write.mode("errorifexists").parquet(path)
    return path


@job
def plan_details(t: Tables) -> DataFrame:
    """Plans with student, class and teacher names, and goals with aspect names ordered by goal id."""
    plans = upgraded(t.plans)
    aspects = t.aspects.select("aspect_id", "name")
    # The aspect lookup (a handful of rows) becomes a map, evaluated once as a scalar subquery,
    # so goals are named without exploding them.
    names = aspects.select(F.map_from_entries(F.collect_list(F.struct("aspect_id", "name")))).scalar()
    st = t.students.select("student_id", F.col("name").alias("student_name"), "class_id")
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    teachers = teacher_accounts(t).select("teacher_id", "teacher_name")
    out = (plans.join(st, "student_id", "left").join(cls, "class_id", "left").join(teachers, "teacher_id", "left")
           .withColumn("_aspect_names", names))
    goals = F.transform(F.array_sort(F.coalesce(F.col("goals"), F.array().cast(t.plans.schema["goals"].dataType)),
                                     lambda a, b: F.when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1)
                                     .otherwise(0)),
                        lambda g: F.struct(g["id"].alias("id"), g["aspect_id"].alias("aspect_id"),
                                           F.try_element_at(F.col("_aspect_names"), g["aspect_id"]).alias("aspect_name"),
                                           g["target"].alias("target"), g["progress"].alias("progress"),
                                           g["status"].alias("status"), g["note"].alias("note")))
    return out.select("plan_id", "student_id", "student_name", "class_name", "teacher_id", "teacher_name", "semester",
                      "school_year", "status", "strengths", "barriers", "target_main", "target_academic",
                      "target_motor", "target_communication", "target_self_care", "created_at",
                      goals.alias("goals"))


@job
def plan_attainment(t: Tables, semester: str | None = None, school_year: str | None = None) -> DataFrame:
    """Per plan of a student who has a class: targets, number of goals and number achieved."""
    plans = t.plans
    if semester is not None:
        plans = plans.where(F.col("semester") == F.lit(semester))
    if school_year is not None:
        plans = plans.where(F.col("school_year") == F.lit(school_year))
    st = t.students.where(F.col("class_id").isNotNull()).select(
        "student_id", "class_id", F.col("name").alias("student_name"), "special_need")
    teachers = teacher_accounts(t).select("teacher_id", "teacher_name")
    goals = F.coalesce(F.col("goals"), F.array().cast(t.plans.schema["goals"].dataType))
    return (plans.join(st, "student_id").join(teachers, "teacher_id", "left")
            .select("plan_id", "class_id", "student_id", "student_name", "special_need", "teacher_name", "semester",
                    "school_year", "status", "target_main", "target_academic", "target_motor",
                    "target_communication", "target_self_care", F.size(goals).cast("long").alias("goal_count"),
                    F.size(F.filter(goals, lambda g: g["status"] == "Tercapai")).cast("long").alias("achieved")))


@job
def flatten_plan_goals(t: Tables) -> DataFrame:
    """One row per goal of every plan, with plan header fields and the goal's position in its list."""
    p = t.plans.select("plan_id", "student_id", "teacher_id", "semester", "school_year",
                       F.col("status").alias("plan_status"), F.posexplode("goals").alias("position", "g"))
    return p.select("plan_id", F.col("position").cast("int"), "student_id", "teacher_id", "semester", "school_year",
                    "plan_status", F.col("g.id").alias("goal_id"), F.col("g.aspect_id").alias("aspect_id"),
                    F.col("g.target").alias("target"), F.col("g.progress").alias("progress"),
                    F.col("g.status").alias("goal_status"), F.col("g.note").alias("note"),
                    F.col("g.updated_at").alias("updated_at"))


def _semester_start(school_year: str, semester: str) -> F.Column:
    """First day of a semester of school year 'Y1/Y2': 1 July of Y1 or 1 January of Y2; NULL for other values."""
    real = F.col(school_year).rlike(r"^\d{4}/\d{4}$")
    first = F.concat(F.substring(school_year, 1, 4), F.lit("-07-01"))
    second = F.concat(F.substring(school_year, 6, 4), F.lit("-01-01"))
    return (F.when(real & (F.col(semester) == "1"), first).when(real & (F.col(semester) == "2"), second)
            .try_cast("date"))


@job
def goal_evidence(t: Tables) -> DataFrame:
    """Per plan goal: the scores measured in its aspect during the plan's semester, beside the reported progress.

    Scores are reduced to one row per student, aspect and semester before the
    join, so goals that share an aspect don't multiply score rows.
    """
    half = F.make_date(F.year("day"), F.when(F.month("day") >= 7, 7).otherwise(1), F.lit(1))
    measured = (facts.scores(t).groupBy("student_id", "aspect_id", half.alias("_start"))
                .agg(F.count(F.lit(1)).alias("score_count"), F.avg("score").alias("mean_score"),
                     (F.max_by("score", "day") - F.min_by("score", "day")).alias("_change")))
    goals = t.plans.select("plan_id", "student_id", _semester_start("school_year", "semester").alias("_start"),
                           F.posexplode("goals").alias("position", "g"))
    goals = goals.select("plan_id", "position", "student_id", F.col("g.id").alias("goal_id"),
                         F.col("g.aspect_id").alias("aspect_id"), F.col("g.progress").alias("progress"),
                         F.col("g.status").alias("status"), "_start")
    return goals.join(measured, ["student_id", "aspect_id", "_start"], "left").select(
        "plan_id", "position", "student_id", "goal_id", "aspect_id", "progress", "status",
        F.coalesce("score_count", F.lit(0)).cast("long").alias("score_count"), "mean_score",
        F.when(F.col("score_count") > 1, F.col("_change")).cast("int").alias("change"))
