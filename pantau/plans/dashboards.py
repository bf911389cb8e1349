"""Dashboard summaries for the administrator, principal, teachers and guardians.

Each summary is keyed by its viewer (teacher, guardian) or is a single row,
built from per-student aggregates so that one snapshot of the facts feeds
every dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantau.functions.bands import SCHOOL_BANDS, child_band, school_band
from pantau.functions.periods import (
    DEFAULT_AS_OF, as_date, day_period, month_any_year_period, month_period, since_period,
)
from pantau.functions.rounding import mean_rounded, percent_rounded
from pantau.operators import facts
from pantau.operators.lookups import active_students, class_sizes
from pantau.plans.job import job
from pantau.plans.rosters import unread_counts
from pantau.sources.tables import Tables


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _one_row(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several global aggregates, each a scalar subquery."""
    spark = frames[0].sparkSession
    cols = [f.select(c).scalar().alias(c) for f in frames for c in f.columns]
    return spark.range(1).select(*cols)


def thirty_day_means(t: Tables, as_of) -> DataFrame:
    """Per student with scores: sum and count of current scores over the last 30 days."""
    return (facts.scores(t, since_period(as_of, 30)).groupBy("student_id")
            .agg(F.sum(F.col("score").cast("long")).alias("s"), F.count(F.lit(1)).alias("n")))


@job
def admin_overview(t: Tables) -> DataFrame:
    """One row: active students, active teachers, all therapists, active classes, last backup setting."""
    st = t.students.agg(F.count(F.when(F.col("active"), 1)).alias("students"))
    te = t.accounts.where(F.col("teacher_id").isNotNull()).agg(
        F.count(F.when(F.col("active"), 1)).alias("teachers"),
        F.count(F.when(F.col("specialty") == "Terapis", 1)).alias("therapists"))
    cl = t.school_classes.agg(F.count(F.when(F.col("active"), 1)).alias("classes"))
    backup = t.settings.where(F.col("key") == "last_backup").agg(F.max("value").alias("last_backup"))
    return _one_row(st, te, cl, backup)


@job
def school_kpis(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row for the principal: active students, teachers, therapists, month's presence, 30-day mean."""
    a = as_date(as_of)
    st = t.students.agg(F.count(F.when(F.col("active"), 1)).alias("students"))
    te = t.accounts.where(F.col("teacher_id").isNotNull() & F.col("active")).agg(
        F.count(F.lit(1)).alias("teachers"), F.count(F.when(F.col("specialty") == "Terapis", 1)).alias("therapists"))
    att = facts.statuses(t, month_period(a.month, a.year)).agg(
        F.count(F.when(F.col("status") == "Hadir", 1)).alias("h"), F.count(F.lit(1)).alias("r"))
    sc = facts.scores(t, since_period(a, 30)).agg(
        F.sum(F.col("score").cast("long")).alias("s"), F.count(F.lit(1)).alias("n"))
    out = _one_row(st, te, att, sc)
    return out.select(F.col("students").cast("long"), F.col("teachers").cast("long"),
                      F.col("therapists").cast("long"),
                      F.coalesce(percent_rounded("h", "r"), F.lit(0)).cast("long").alias("pct_present"),
                      F.coalesce(mean_rounded("s", "n"), F.lit(0)).cast("long").alias("mean_score"))


@job
def status_distribution(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active students per school-wide development band of their 30-day mean (three rows)."""
    m = (active_students(t).select("student_id").join(thirty_day_means(t, as_of), "student_id", "left")
         .select(school_band(mean_rounded("s", "n")).alias("band")))
    counts = m.groupBy("band").agg(F.count(F.lit(1)).alias("students"))
    bands = t.spark.createDataFrame([(b, i) for i, b in enumerate(SCHOOL_BANDS)], "band string, _o int")
    # The three band labels are a fixed list.
    return F.broadcast(bands).join(counts, "band", "left").select("band", _zero("students"))


@job
def class_scores(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active class with active students: rounded 30-day mean pooled over its students' score rows."""
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "class_id")
    per_student = st.join(thirty_day_means(t, as_of), "student_id", "left")
    per_class = per_student.groupBy("class_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    cls = t.school_classes.where(F.col("active")).select("class_id", F.col("name").alias("class_name"))
    return cls.join(per_class, "class_id").select("class_id", "class_name",
                                                  mean_rounded("s", "n").alias("mean_score"))


@job
def teacher_class_progress(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per teacher and active assigned class: active students and how many this teacher scored today."""
    a = as_date(as_of)
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "class_id")
    scored = (facts.scores(t, day_period(a)).select("teacher_id", "student_id").distinct()
              .join(st, "student_id").groupBy("teacher_id", "class_id")
              .agg(F.count(F.lit(1)).alias("scored_today")))
    cls = t.school_classes.where(F.col("active")).select("class_id", F.col("name").alias("class_name"))
    out = (t.class_teachers.select("teacher_id", "class_id", "homeroom").join(cls, "class_id")
           .join(class_sizes(t), "class_id", "left").join(scored, ["teacher_id", "class_id"], "left"))
    return out.select("teacher_id", "class_id", "class_name", "homeroom", _zero("student_count"),
                      _zero("scored_today"))


@job
def at_risk_students(t: Tables, as_of=DEFAULT_AS_OF, k: int | None = 5) -> DataFrame:
    """Per teacher, up to ``k`` active students of their classes whose 30-day mean is below 60 or missing."""
    a = as_date(as_of)
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    st = (active_students(t).where(F.col("class_id").isNotNull())
          .select("student_id", "student_no", "name", "special_need", "class_id")
          .join(thirty_day_means(t, a), "student_id", "left")
          .withColumn("mean_score", mean_rounded("s", "n"))
          .where(F.col("mean_score").isNull() | (F.col("mean_score") < 60)))
    pairs = t.class_teachers.select("teacher_id", "class_id").distinct()
    cand = pairs.join(st, "class_id")
    if k is not None:
        w = Window.partitionBy("teacher_id").orderBy("student_id")
        cand = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(k)).drop("_rn")
    hadir = (facts.statuses(t, month_any_year_period(a.month)).where(F.col("status") == "Hadir")
             .groupBy("student_id").agg(F.count(F.lit(1)).alias("hadir")))
    return (cand.join(cls, "class_id", "left").join(hadir, "student_id", "left")
            .select("teacher_id", "student_id", "student_no", "name", "special_need", "class_id", "class_name",
                    "mean_score", _zero("hadir")))


@job
def teacher_input_progress(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per teacher: active students in their classes, how many anyone scored today, and unread messages."""
    a = as_date(as_of)
    st = active_students(t).where(F.col("class_id").isNotNull()).select("student_id", "class_id")
    mine = (t.class_teachers.select("teacher_id", "class_id").distinct().join(st, "class_id")
            .select("teacher_id", "student_id").distinct())
    today = facts.scores(t, day_period(a)).select("student_id").distinct().withColumn(
        "_scored", F.lit(1))
    per_teacher = mine.join(today, "student_id", "left").groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("total_students"), F.count("_scored").alias("scored_today"))
    unread = unread_counts(t).withColumnRenamed("recipient_id", "user_id")
    out = (t.accounts.where(F.col("teacher_id").isNotNull()).select("user_id", "teacher_id")
           .join(per_teacher, "teacher_id", "left").join(unread, "user_id", "left"))
    return out.select("user_id", "teacher_id", _zero("total_students"), _zero("scored_today"), _zero("unread"))


# Titles and detail texts of the teacher's to-do rows.
TASK_TEXTS = {
    "input_perkembangan": ("Input perkembangan harian belum lengkap", "%d dari %d siswa belum diinput hari ini"),
    "pesan": ("Pesan belum dibaca", "%d pesan perlu ditindaklanjuti"),
    "siswa": ("Siswa perlu perhatian", "%d siswa perlu dipantau"),
}


@job
def teacher_pending_tasks(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Up to three to-do rows per teacher, each only when its count is positive."""
    prog = teacher_input_progress.frame(t, as_of=as_of)
    risk = at_risk_students.frame(t, as_of=as_of, k=5).groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("c"))
    base = prog.join(risk, "teacher_id", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    missing = F.col("total_students") - F.col("scored_today")
    tasks = F.array(
        F.struct(F.lit("input_perkembangan").alias("kind"), F.lit(TASK_TEXTS["input_perkembangan"][0]).alias("title"),
                 F.format_string(TASK_TEXTS["input_perkembangan"][1], missing, F.col("total_students")).alias("detail"),
                 missing.alias("n")),
        F.struct(F.lit("pesan").alias("kind"), F.lit(TASK_TEXTS["pesan"][0]).alias("title"),
                 F.format_string(TASK_TEXTS["pesan"][1], F.col("unread")).alias("detail"), F.col("unread").alias("n")),
        F.struct(F.lit("siswa").alias("kind"), F.lit(TASK_TEXTS["siswa"][0]).alias("title"),
                 F.format_string(TASK_TEXTS["siswa"][1], F.col("c")).alias("detail"), F.col("c").alias("n")),
    )
    rows = base.select("user_id", "teacher_id", F.explode(F.filter(tasks, lambda x: x["n"] > 0)).alias("task"))
    return rows.select("user_id", "teacher_id", "task.kind", "task.title", "task.detail")


@job
def guardian_children(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per guardian and linked child: class, 30-day mean with band, this month's presence and today's status."""
    a = as_date(as_of)
    links = t.guardianships.select("user_id", "student_id", "relationship").distinct()
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    month_counts = facts.statuses(t, month_any_year_period(a.month)).groupBy("student_id").agg(
        F.count(F.when(F.col("status") == "Hadir", 1)).alias("hadir"), F.count(F.lit(1)).alias("total_days"))
    today = facts.statuses(t, day_period(a)).select("student_id", F.col("status").alias("today_status"))
    per_student = (t.students.select("student_id", "name", "student_no", "class_id")
                   .join(cls, "class_id", "left").join(thirty_day_means(t, a), "student_id", "left")
                   .join(month_counts, "student_id", "left").join(today, "student_id", "left")
                   .withColumn("mean_score", mean_rounded("s", "n")))
    return links.join(per_student, "student_id").select(
        "user_id", "student_id", "relationship", "name", "student_no", "class_id", "class_name", "mean_score",
        child_band("mean_score").alias("band"), _zero("hadir"), _zero("total_days"), "today_status")


def _nested(df: DataFrame, key: str, name: str, order: list[str] | None = None) -> DataFrame:
    """Per ``key``: the rows of ``df`` (without the key) as an array column ``name``, sorted by ``order``."""
    cols = [c for c in df.columns if c != key]
    order = order or []
    items = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    return df.groupBy(key).agg(F.array_sort(F.collect_list(items)).alias(name))


@job
def role_dashboards(t: Tables, as_of=DEFAULT_AS_OF, viewers=None) -> DataFrame:
    """One nested dashboard row per active account, holding the parts its role sees.

    Administrator: the overview and the 20 newest audit events. Principal: the
    school indicators, the status distribution and class scores. Teacher: class
    progress, students needing attention, input progress, to-do rows and the
    newest notifications. Guardian: each child's summary, the first child's
    latest notes and the newest notifications (empty lists without a child).
    Teachers and guardians with a child also see the school's next three events.
    School-wide parts are scalar subqueries; per-viewer parts are aggregated
    by viewer and joined on it, so every part comes from the same tables.
    """
    from pantau.plans.activity import audit_trail, calendar_events
    from pantau.plans.access import first_children
    from pantau.plans.messaging import guardian_notifications, teacher_notifications
    from pantau.plans.progress import latest_notes

    acc = t.accounts.where(F.col("active"))
    if viewers is not None:
        acc = acc.where(F.col("user_id").isin([int(v) for v in viewers]))
    acc = acc.select(F.col("user_id").alias("viewer_id"), "role", "teacher_id")

    overview = admin_overview.frame(t)
    recent = audit_trail.frame(t, limit=20)
    admin = F.struct(overview.select(F.struct(*overview.columns)).scalar().alias("overview"),
                     recent.select(F.sort_array(F.collect_list(F.struct(
                         "created_at", "id", "user_name", "role", "action", "detail")), asc=False)).scalar()
                     .alias("recent_activity"))
    kpis = school_kpis.frame(t, as_of=as_of)
    dist = status_distribution.frame(t, as_of=as_of)
    scores = class_scores.frame(t, as_of=as_of)
    principal = F.struct(kpis.select(F.struct(*kpis.columns)).scalar().alias("kpis"),
                         dist.select(F.collect_list(F.struct(*dist.columns))).scalar().alias("status_distribution"),
                         scores.select(F.array_sort(F.collect_list(F.struct("class_name", "class_id", "mean_score"))))
                         .scalar().alias("class_scores"))

    classes = _nested(teacher_class_progress.frame(t, as_of=as_of), "teacher_id", "classes", ["class_name"])
    risk = _nested(at_risk_students.frame(t, as_of=as_of, k=5), "teacher_id", "at_risk", ["student_id"])
    progress = (teacher_input_progress.frame(t, as_of=as_of)
                .select("teacher_id", F.struct("total_students", "scored_today", "unread").alias("input_progress")))
    tasks = _nested(teacher_pending_tasks.frame(t, as_of=as_of).drop("user_id"), "teacher_id", "tasks", ["kind"])
    t_notes = _nested(teacher_notifications.frame(t), "user_id", "notifications", ["rank"]).withColumnRenamed(
        "user_id", "viewer_id")

    children = _nested(guardian_children.frame(t, as_of=as_of), "user_id", "children", ["student_id"])
    first = first_children(t).select("user_id", F.col("student_id").alias("_first_child"))
    notes = latest_notes.frame(t, k=5)
    child_notes = (first.join(notes.withColumnRenamed("student_id", "_first_child"), "_first_child")
                   .drop("_first_child"))
    child_notes = _nested(child_notes, "user_id", "first_child_notes", ["rank"])
    g_notes = _nested(guardian_notifications.frame(t), "user_id", "notifications", ["rank"]).withColumnRenamed(
        "notifications", "g_notifications")

    out = (acc.join(classes, "teacher_id", "left").join(risk, "teacher_id", "left")
           .join(progress, "teacher_id", "left").join(tasks, "teacher_id", "left")
           .join(t_notes, "viewer_id", "left")
           .join(children.withColumnRenamed("user_id", "viewer_id"), "viewer_id", "left")
           .join(child_notes.withColumnRenamed("user_id", "viewer_id"), "viewer_id", "left")
           .join(g_notes.withColumnRenamed("user_id", "viewer_id"), "viewer_id", "left"))

    # Three rows, however long the calendar is.
    coming = calendar_events.frame(t, as_of=as_of, upcoming=3).where("is_next").select(F.array_sort(F.collect_list(F.struct(
        "day", "start_time", "event_id", "title", "description", "end_time", "location", "kind", "creator_name")))).scalar()

    def arr(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.array().cast(out.schema[c].dataType))

    teacher = F.struct(arr("classes").alias("classes"), arr("at_risk").alias("at_risk"),
                       F.col("input_progress"), arr("tasks").alias("tasks"),
                       arr("notifications").alias("notifications"), coming.alias("upcoming_events"))
    guardian = F.struct(arr("children").alias("children"), arr("first_child_notes").alias("first_child_notes"),
                        arr("g_notifications").alias("notifications"),
                        F.when(F.col("children").isNotNull(), coming).otherwise(F.slice(coming, 1, 0))
                        .alias("upcoming_events"))
    role = F.col("role")
    return out.select("viewer_id", "role",
                      F.when(role == "admin", admin).alias("admin"),
                      F.when(role == "kepsek", principal).alias("principal"),
                      F.when(role == "guru", teacher).alias("teacher"),
                      F.when(role == "wali", guardian).alias("guardian"))
