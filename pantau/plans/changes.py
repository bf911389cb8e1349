"""Bulk changes: validated submissions merged into the tables, with rejects.

Every change set is a DataFrame with a ``seq`` column giving arrival order.
A change is validated first and a rejected change has no effect. Where the
order inside a batch matters (the first submission of a number wins, the last
guardian set becomes primary) it is resolved with per-key aggregates over
``seq`` rather than by replaying rows one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.text import blank_to_null, is_blank, leading_int
from pantau.operators.ids import assign_ids, max_id
from pantau.plans.access import teacher_guardian_links
from pantau.sources.schemas import ROLES
from pantau.sources.tables import Tables

def _null_str() -> F.Column:
    return F.lit(None).cast("string")


def _first_reason(*rules: tuple[F.Column, str]) -> F.Column:
    """The reason of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(_null_str())


def _first_per_key(df: DataFrame, key: F.Column, ok: F.Column) -> DataFrame:
    """Flag ``_dup`` on rows passing ``ok`` that are not the earliest such row of their key."""
    firsts = (df.where(ok).groupBy(key.alias("_key")).agg(F.min("seq").alias("_first_seq")))
    return (df.withColumn("_key", key).join(firsts, "_key", "left")
            .withColumn("_dup", ok & (F.col("seq") != F.col("_first_seq"))).drop("_key", "_first_seq"))


# ---------------------------------------------------------------- students

GENDERS = {"Laki-laki": "L", "Perempuan": "P"}  # submitted spelling -> stored code


def student_submissions(existing: DataFrame, subs: DataFrame) -> DataFrame:
    """Validate student create submissions; one row per submission with the stored values.

    Required: student_no, name, birth_date, gender (NULL or '' rejects).
    Gender 'Laki-laki'/'Perempuan' (or the codes L/P) map to L/P; empty text
    becomes NULL; class and entry year parse from their leading digits; a
    number already stored, or taken by an earlier accepted submission, rejects.
    """
    g = F.trim(F.col("gender"))
    gender = (F.when(g == "Laki-laki", "L").when(g == "Perempuan", "P")
              .when(g.isin("L", "P"), g).otherwise(_null_str()))
    norm = subs.select(
        "seq", blank_to_null("student_no").alias("student_no"), blank_to_null("name").alias("name"),
        F.col("birth_date").cast("string").alias("_birth"), F.col("gender").alias("_gender"),
        gender.alias("gender"), blank_to_null("address").alias("address"),
        blank_to_null("special_need").alias("special_need"),
        leading_int(F.col("class_id").cast("string")).alias("class_id"),
        leading_int(F.col("entry_year").cast("string")).cast("int").alias("entry_year"))
    norm = norm.withColumn("birth_date", F.col("_birth").try_cast("date"))
    missing = (F.col("student_no").isNull() | F.col("name").isNull() | is_blank("_birth")
               | is_blank("_gender"))
    invalid = F.col("birth_date").isNull() | F.col("gender").isNull()
    ok = ~missing & ~invalid
    taken = existing.select(F.col("student_no").alias("_taken_no")).distinct().withColumn("_taken", F.lit(True))
    checked = _first_per_key(norm, F.col("student_no"), ok)
    checked = checked.join(taken, checked.student_no == taken._taken_no, "left").drop("_taken_no")
    reason = _first_reason((missing, "missing_field"), (invalid, "invalid_value"),
                           (F.col("_taken").isNotNull() | F.col("_dup"), "duplicate_student_no"))
    checked = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    stored = ["student_no", "name", "birth_date", "gender", "address", "special_need", "class_id", "entry_year"]
    return checked.select("seq", "accepted", "reason",
                         *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in stored],
                         F.when(F.col("accepted"), F.lit(True)).alias("active"))


def apply_student_submissions(t: Tables, subs: DataFrame, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New students table, rejects and audit rows for a batch of create submissions."""
    checked = student_submissions(t.students, subs)
    new = assign_ids(checked.where(F.col("accepted")), "seq", "student_id", max_id(t.students, "student_id"))
    new_rows = new.select(
        "student_id", "student_no", "name", "birth_date", "gender", "address", "special_need", "class_id",
        F.col("entry_year").cast("int"), _null_str().alias("photo"), F.lit(True).alias("active"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"), F.lit(now).cast("timestamp_ntz").alias("updated_at"))
    students = t.students.unionByName(new_rows)
    rejects = checked.where(~F.col("accepted")).select("seq", "reason")
    audit = checked.where(F.col("accepted")).select(
        F.lit("students").alias("source"), "seq", F.lit(1).cast("long").alias("user_id"),
        F.lit("Buat Siswa").alias("action"), F.concat(F.lit("Siswa baru: "), F.col("name")).alias("detail"))
    return students, rejects, audit


# ---------------------------------------------------------------- guardians

def guardian_assignments(t: Tables, changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Replay guardian assignments: each valid one appends a primary link and demotes the student's others.

    ``changes`` has seq, student_id, user_id, relationship. Only an active
    account with role 'wali' is accepted. The final primary link of a student
    is its highest accepted seq. Returns one row per change.
    """
    walis = (t.accounts.where(F.col("active") & (F.col("role") == "wali"))
             .select("user_id", F.lit(True).alias("_ok")))
    checked = changes.join(walis, "user_id", "left").withColumn("accepted", F.coalesce("_ok", F.lit(False)))
    last = (checked.where(F.col("accepted")).groupBy("student_id").agg(F.max("seq").alias("_last")))
    out = checked.join(last, "student_id", "left")
    return out.select(
        "seq", "student_id", "user_id", "accepted",
        F.when(F.col("accepted"), F.coalesce(F.col("relationship"), F.lit("Wali"))).alias("relationship"),
        F.when(F.col("accepted"), F.col("seq") == F.col("_last")).alias("is_primary"))


def apply_guardian_assignments(t: Tables, changes: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """New link table (existing links demoted where a student got a new primary) and rejects."""
    checked = guardian_assignments(t, changes)
    accepted = checked.where(F.col("accepted"))
    touched = accepted.select("student_id").distinct().withColumn("_touched", F.lit(True))
    old = (t.guardianships.join(touched, "student_id", "left")
           .withColumn("is_primary", F.when(F.col("_touched"), F.lit(False)).otherwise(F.col("is_primary")))
           .drop("_touched"))
    new = assign_ids(accepted, "seq", "link_id", max_id(t.guardianships, "link_id")).select(
        "link_id", "student_id", "user_id", "relationship", "is_primary",
        F.lit(now).cast("timestamp_ntz").alias("created_at"))
    rejects = checked.where(~F.col("accepted")).select("seq", F.lit("not_an_active_guardian").alias("reason"))
    return old.unionByName(new), rejects


# ---------------------------------------------------------------- classes and assignments

def apply_class_changes(classes: DataFrame, assignments: DataFrame, creates: DataFrame,
                        homeroom_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert classes and apply homeroom changes.

    ``creates`` rows carry class_id, name, level_id, level_name, school_year,
    capacity, active (missing or 0 capacity becomes 10). ``homeroom_updates``
    carry seq, class_id, teacher_id: the class's last update (highest seq)
    becomes its only homeroom teacher; an update without a teacher demotes all.
    """
    cap = F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(10)).otherwise(F.col("capacity"))
    new_classes = classes.unionByName(creates.withColumn("capacity", cap.cast("int")), allowMissingColumns=True)
    last = (homeroom_updates.groupBy("class_id")
            .agg(F.max_by("teacher_id", "seq").alias("_homeroom"), F.lit(True).alias("_updated")))
    new_assign = (assignments.join(last, "class_id", "left")
                  .withColumn("homeroom", F.when(F.col("_updated"), F.coalesce(
                      F.col("teacher_id") == F.col("_homeroom"), F.lit(False))).otherwise(F.col("homeroom")))
                  .drop("_homeroom", "_updated"))
    return new_classes, new_assign


def class_homerooms(classes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per class: capacity and the flagged homeroom teacher (lowest teacher id if several)."""
    hr = assignments.where(F.col("homeroom")).groupBy("class_id").agg(F.min("teacher_id").alias("homeroom_teacher_id"))
    return classes.join(hr, "class_id", "left").select("class_id", F.col("capacity").cast("int"),
                                                       "homeroom_teacher_id")


def merge_assignments(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge assignment changes keyed on (class, teacher).

    ``changes`` has seq, op ('assign' or 'remove'), class_id, teacher_id and
    homeroom. The latest change of a pair wins: an assignment sets the flag
    (false when NULL), a removal deletes the pair. Other homeroom teachers are
    not demoted.
    """
    latest = (changes.groupBy("class_id", "teacher_id")
              .agg(F.max_by(F.struct("op", "homeroom"), F.col("seq")).alias("_c")))
    cur = existing.select("class_id", "teacher_id", "homeroom", F.lit(True).alias("_old"))
    merged = cur.join(latest, ["class_id", "teacher_id"], "full")
    keep = F.col("_c").isNull() | (F.col("_c.op") == "assign")
    return merged.where(keep).select(
        "class_id", "teacher_id",
        F.when(F.col("_c").isNotNull(), F.coalesce(F.col("_c.homeroom"), F.lit(False)))
        .otherwise(F.col("homeroom")).alias("homeroom"))


# ---------------------------------------------------------------- accounts

def account_submissions(existing: DataFrame, subs: DataFrame) -> DataFrame:
    """Validate account creations: required fields, a known role, and an email unique ignoring case."""
    missing = is_blank("name") | is_blank("email") | is_blank("role")
    bad_role = ~F.col("role").isin(*ROLES)
    ok = ~missing & ~bad_role
    checked = _first_per_key(subs, F.lower(F.col("email")), ok)
    taken = existing.select(F.lower(F.col("email")).alias("_taken_email")).distinct().withColumn("_taken", F.lit(True))
    checked = checked.join(taken, F.lower(checked.email) == taken._taken_email, "left").drop("_taken_email")
    reason = _first_reason((missing, "missing_field"), (bad_role, "invalid_role"),
                           (F.col("_taken").isNotNull() | F.col("_dup"), "duplicate_email"))
    checked = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    profile = F.col("accepted") & (F.col("role") == "guru")
    return checked.select("seq", "accepted", "reason", "email", "role", "name", "phone",
                         profile.alias("has_profile"),
                         F.when(profile, F.coalesce(blank_to_null("specialty"), F.lit("Guru Kelas"))).alias("specialty"))


def apply_account_submissions(t: Tables, subs: DataFrame, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New accounts table (teacher profiles as columns), rejects and audit rows."""
    checked = account_submissions(t.accounts, subs)
    acc = assign_ids(checked.where(F.col("accepted")), "seq", "user_id", max_id(t.accounts, "user_id"))
    teachers = assign_ids(acc.where(F.col("has_profile")).select("seq", "user_id"), "seq", "teacher_id",
                          max_id(t.accounts, "teacher_id"))
    acc = acc.join(teachers.select("user_id", "teacher_id"), "user_id", "left")
    ts = F.lit(now).cast("timestamp_ntz")
    rows = acc.select("user_id", "name", "email", "role", "phone", _null_str().alias("photo"),
                      F.lit(True).alias("active"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
                      _null_str().alias("login_ip"), ts.alias("created_at"), ts.alias("updated_at"), "teacher_id",
                      _null_str().alias("staff_no"), "specialty",
                      F.when(F.col("has_profile"), ts.cast("date")).alias("joined_on"))
    rejects = checked.where(~F.col("accepted")).select("seq", "reason")
    audit = checked.where(F.col("accepted")).select(
        F.lit("accounts").alias("source"), "seq", F.lit(1).cast("long").alias("user_id"),
        F.lit("Buat Akun").alias("action"),
        F.format_string("Akun baru: %s (%s)", F.col("name"), F.col("role")).alias("detail"))
    return t.accounts.unionByName(rows), rejects, audit


def audit_rows(student_checked: DataFrame, account_checked: DataFrame, actor: int = 1) -> DataFrame:
    """Audit rows for accepted student and account creations."""
    st = student_checked.where(F.col("accepted")).select(
        F.lit("students").alias("source"), "seq", F.lit(actor).cast("long").alias("user_id"),
        F.lit("Buat Siswa").alias("action"), F.concat(F.lit("Siswa baru: "), F.col("name")).alias("detail"))
    ac = account_checked.where(F.col("accepted")).select(
        F.lit("accounts").alias("source"), "seq", F.lit(actor).cast("long").alias("user_id"),
        F.lit("Buat Akun").alias("action"),
        F.format_string("Akun baru: %s (%s)", F.col("name"), F.col("role")).alias("detail"))
    return st.unionByName(ac)


# ---------------------------------------------------------------- plans

# Headings of the composed main target, in order, with the field each one shows.
MAIN_TARGET_SECTIONS = (("Kognitif:", "target_academic"), ("Motorik:", "target_motor"),
                        ("Komunikasi:", "target_communication"), ("Bina Diri:", "target_self_care"))


def composed_main_target() -> F.Column:
    parts = []
    for heading, field in MAIN_TARGET_SECTIONS:
        parts.append(F.concat(F.lit(heading + "\n"), F.when(is_blank(field), F.lit("-")).otherwise(F.col(field))))
    text = F.concat_ws("\n\n", *parts)
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def plan_submissions(t: Tables, subs: DataFrame) -> DataFrame:
    """Validate plan creations; the actor needs a teacher profile. Legacy targets fill blank new ones."""
    actors = (t.accounts.where(F.col("teacher_id").isNotNull())
              .select(F.col("user_id").alias("actor_id"), F.col("teacher_id").alias("_actor_teacher")))
    out = subs.join(actors, "actor_id", "left")
    for target, legacy in (("target_communication", "target_social"), ("target_self_care", "target_behavior")):
        out = out.withColumn(target, F.when(is_blank(target), blank_to_null(legacy)).otherwise(F.col(target)))
    accepted = F.col("_actor_teacher").isNotNull()
    return out.select("*", accepted.alias("accepted"),
                      F.when(accepted, composed_main_target()).alias("_main"))


def apply_plan_submissions(t: Tables, subs: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """New plans table with the accepted creations as drafts, and the checked submissions."""
    checked = plan_submissions(t, subs)
    ok = assign_ids(checked.where(F.col("accepted")), "seq", "plan_id_new", max_id(t.plans, "plan_id"))
    ts = F.lit(now).cast("timestamp_ntz")
    rows = ok.select(F.col("plan_id_new").alias("plan_id"), "student_id",
                     F.col("_actor_teacher").alias("teacher_id"), "semester", "school_year", "strengths",
                     "barriers", F.col("_main").alias("target_main"), "target_academic", "target_motor",
                     "target_communication", "target_self_care", F.lit("Draft").alias("status"),
                     ts.alias("created_at"), ts.alias("updated_at"),
                     F.array().cast(t.plans.schema["goals"].dataType).alias("goals"))
    base = t.plans.drop(*[c for c in ("target_social", "target_behavior") if c in t.plans.columns])
    return base.unionByName(rows, allowMissingColumns=True), checked


# ---------------------------------------------------------------- messages and announcements

def message_requests(t: Tables, reqs: DataFrame) -> DataFrame:
    """Validate outgoing messages: active sender, a body, an active recipient, and teacher-guardian pairing."""
    acc = t.accounts.select("user_id", "role", "active")
    s = acc.select(F.col("user_id").alias("sender_id"), F.col("role").alias("_srole"),
                   F.col("active").alias("_sactive"))
    r = acc.select(F.col("user_id").alias("recipient_id"), F.col("role").alias("_rrole"),
                   F.col("active").alias("_ractive"))
    pairs = teacher_guardian_links(t).withColumn("_paired", F.lit(True))
    j = reqs.join(s, "sender_id", "left").join(r, "recipient_id", "left")
    fwd = pairs.select(F.col("teacher_user_id").alias("sender_id"), F.col("guardian_user_id").alias("recipient_id"),
                       F.col("_paired").alias("_tg"))
    rev = pairs.select(F.col("teacher_user_id").alias("recipient_id"), F.col("guardian_user_id").alias("sender_id"),
                       F.col("_paired").alias("_gt"))
    j = j.join(fwd, ["sender_id", "recipient_id"], "left").join(rev, ["sender_id", "recipient_id"], "left")
    not_allowed = (((F.col("_srole") == "guru") & (F.col("_rrole") == "wali") & F.col("_tg").isNull())
                   | ((F.col("_srole") == "wali") & F.col("_gt").isNull()))
    reason = _first_reason((~F.coalesce(F.col("_sactive"), F.lit(False)), "inactive_sender"),
                           (is_blank("body"), "empty_body"),
                           (~F.coalesce(F.col("_ractive"), F.lit(False)), "unknown_recipient"),
                           (not_allowed, "not_allowed"))
    return j.select("*", reason.alias("reason")).select(
        "seq", "sender_id", "recipient_id", "student_id", F.col("reason").isNull().alias("accepted"), "reason",
        blank_to_null("subject").alias("subject"), "body")


def mark_threads_read(messages: DataFrame, requests: DataFrame, now) -> DataFrame:
    """Stamp unread messages from each requested sender to the reader as read at ``now``.

    ``requests`` has reader_id and sender_id. Applying the same requests
    again changes nothing, because only unread messages are stamped.
    """
    req = (requests.select(F.col("reader_id").alias("recipient_id"), "sender_id").distinct()
           .withColumn("_req", F.lit(True)))
    j = messages.join(req, ["recipient_id", "sender_id"], "left")
    stamp = F.col("_req").isNotNull() & (F.col("is_read") == F.lit(False))
    return j.select(*[F.when(stamp, F.lit(True)).otherwise(F.col("is_read")).alias("is_read") if c == "is_read"
                      else F.when(stamp, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("read_at")).alias("read_at")
                      if c == "read_at" else F.col(c) for c in messages.columns])


def announcement_requests(t: Tables, reqs: DataFrame) -> DataFrame:
    """Validate announcement requests: role, required text, and a teacher's class."""
    actors = t.accounts.select(F.col("user_id").alias("sender_id"), F.col("role").alias("_role"),
                               F.col("active").alias("_active"), F.col("teacher_id").alias("_tid"))
    taught = (t.class_teachers.select(F.col("teacher_id").alias("_tid"), F.col("class_id").alias("_cls"))
              .distinct().withColumn("_teaches", F.lit(True)))
    j = reqs.join(actors, "sender_id", "left")
    j = j.join(taught, (j._tid == taught._tid) & (j.class_id == taught._cls), "left").drop(taught._tid)
    is_guru = F.col("_role") == "guru"
    reason = _first_reason(
        (~(F.coalesce(F.col("_active"), F.lit(False)) & F.col("_role").isin("admin", "kepsek", "guru")),
         "not_allowed"),
        (is_blank("title") | is_blank("body"), "missing_text"),
        (is_guru & (F.col("class_id").isNull() | F.col("_teaches").isNull()), "class_not_taught"))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    target = F.when(is_guru, F.lit("wali")).otherwise(F.coalesce(blank_to_null("target_role"), F.lit("semua")))
    status = F.coalesce(blank_to_null("status"), F.lit("Terkirim"))
    return j.select("seq", "accepted", "reason", F.when(F.col("accepted"), target).alias("target_role"),
                    F.when(F.col("accepted"), F.col("class_id")).alias("class_id"),
                    F.when(F.col("accepted"), status).alias("status"))


def insert_receipts_if_absent(existing: DataFrame, receipts: DataFrame) -> DataFrame:
    """Read receipts where absent: per (announcement, user) the first receipt by read_at wins."""
    allr = existing.select("announcement_id", "user_id", "read_at").unionByName(
        receipts.select("announcement_id", "user_id", "read_at"))
    return allr.groupBy("announcement_id", "user_id").agg(F.min("read_at").alias("read_at"))


# ---------------------------------------------------------------- reports

def report_requests(t: Tables, reqs: DataFrame) -> DataFrame:
    """Report records for requests (kind, period, class_id or NULL for the whole school).

    Counts are a snapshot of active students: of the class, or of the school,
    and the distinct classes among those students.
    """
    st = t.students.where(F.col("active")).select("student_id", "class_id")
    per_class = st.where(F.col("class_id").isNotNull()).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("_n"))
    names = t.school_classes.select("class_id", F.col("name").alias("_cname"))
    # School-wide counts are scalar subqueries.
    j = (reqs.join(per_class, "class_id", "left").join(names, "class_id", "left")
         .withColumn("_sn", st.select(F.count(F.lit(1))).scalar())
         .withColumn("_sc", st.select(F.countDistinct("class_id")).scalar()))
    has_class = F.col("class_id").isNotNull()
    title = F.concat(F.lit("Laporan "), F.col("kind"), F.lit(" "), F.col("period"),
                     F.when(has_class & F.col("_cname").isNotNull(), F.concat(F.lit(" - "), F.col("_cname")))
                     .otherwise(F.lit("")))
    return j.select("class_id", "kind", "period", title.alias("title"),
                    F.when(has_class, F.coalesce("_n", F.lit(0))).otherwise(F.col("_sn")).cast("long")
                    .alias("student_count"),
                    F.when(has_class, F.when(F.coalesce("_n", F.lit(0)) > 0, 1).otherwise(0))
                    .otherwise(F.col("_sc")).cast("long").alias("class_count"),
                    F.lit("Final").alias("status"))


# ---------------------------------------------------------------- catalog

def update_aspects(aspects: DataFrame, changes: DataFrame) -> DataFrame:
    """Update aspect weight and description by id; the latest non-NULL value per field wins."""
    latest = changes.groupBy("aspect_id").agg(
        F.max_by("weight", F.when(F.col("weight").isNotNull(), F.col("seq"))).alias("_w"),
        F.max_by("description", F.when(F.col("description").isNotNull(), F.col("seq"))).alias("_d"))
    j = aspects.join(latest, "aspect_id", "left")
    return j.select(*[F.coalesce(F.col("_w"), F.col("weight")).cast("int").alias("weight") if c == "weight"
                      else F.coalesce(F.col("_d"), F.col("description")).alias("description") if c == "description"
                      else F.col(c) for c in aspects.columns])


# ---------------------------------------------------------------- account edits and single reads

def account_edits(accounts: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply account edits: per account the latest non-empty name, phone, active flag and email win.

    ``edits`` has seq, user_id, name, phone, active, email (any may be NULL,
    which keeps the stored value). A new email is refused when another
    account holds it, compared trimmed and ignoring case. Returns the new
    accounts table and the refused edits with a reason.
    """
    fields = ["name", "phone", "active", "email"]
    latest = edits.groupBy("user_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull() & (F.col(c).cast("string") != ""), F.col("seq"))).alias(f"_{c}")
        for c in fields])
    holders = accounts.select(F.lower(F.trim("email")).alias("_key"), F.col("user_id").alias("_holder"))
    checked = latest.join(holders, F.lower(F.trim(F.col("_email"))) == holders._key, "left")
    taken = F.col("_holder").isNotNull() & (F.col("_holder") != F.col("user_id"))
    refused = checked.where(taken).select("user_id", F.lit("email_taken").alias("reason")).distinct()
    ok = checked.withColumn("_email", F.when(taken, F.lit(None).cast("string")).otherwise(F.col("_email"))) \
        .drop("_key", "_holder").dropDuplicates(["user_id"])
    j = accounts.join(ok, "user_id", "left")
    out = j.select(*[F.coalesce(F.col(f"_{c}"), F.col(c)).cast(accounts.schema[c].dataType).alias(c)
                     if c in fields else F.col(c) for c in accounts.columns])
    return out, refused


def mark_read_by_id(messages: DataFrame, requests: DataFrame, now) -> DataFrame:
    """Stamp single messages read at ``now``, by id, when the reader is the recipient (even if read before)."""
    req = requests.select(F.col("message_id"), F.col("reader_id").alias("recipient_id")).distinct() \
        .withColumn("_req", F.lit(True))
    j = messages.join(req, ["message_id", "recipient_id"], "left")
    stamp = F.col("_req").isNotNull()
    return j.select(*[F.when(stamp, F.lit(True)).otherwise(F.col("is_read")).alias("is_read") if c == "is_read"
                      else F.when(stamp, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("read_at")).alias("read_at")
                      if c == "read_at" else F.col(c) for c in messages.columns])


# ---------------------------------------------------------------- appending accepted requests

def apply_message_requests(t: Tables, reqs: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Messages with the accepted requests appended (unread, new ids), and the rejects with a reason."""
    checked = message_requests(t, reqs)
    ok = assign_ids(checked.where(F.col("accepted")), "seq", "message_id", max_id(t.messages, "message_id"))
    rows = ok.select("message_id", "sender_id", "recipient_id", "student_id", "subject", "body",
                     F.lit(False).alias("is_read"), F.lit(None).cast("timestamp_ntz").alias("read_at"),
                     F.lit(now).cast("timestamp_ntz").alias("created_at"))
    rejects = checked.where(~F.col("accepted")).select("seq", "reason")
    return t.messages.unionByName(rows), rejects


def apply_announcement_requests(t: Tables, reqs: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Announcements with the accepted requests appended (no receipts yet), and the rejects."""
    checked = announcement_requests(t, reqs).join(reqs.select("seq", "sender_id", "title", "body"), "seq")
    ok = assign_ids(checked.where(F.col("accepted")), "seq", "announcement_id",
                    max_id(t.announcements, "announcement_id"))
    read_type = t.announcements.schema["reads"].dataType
    rows = ok.select("announcement_id", "sender_id", "title", "body", "target_role", "class_id", "status",
                     F.lit(now).cast("timestamp_ntz").alias("created_at"), F.array().cast(read_type).alias("reads"))
    rejects = checked.where(~F.col("accepted")).select("seq", "reason")
    return t.announcements.unionByName(rows), rejects
