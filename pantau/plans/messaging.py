"""Messages, announcements and notification feeds.

Feeds that pair viewers with items (announcements addressed to a role, every
account an administrator may message) grow as products of two tables. They
are built with a bucket-spread join so no single task holds a whole side, and
they take the viewer set as a parameter so callers can bound their size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantau.functions.periods import DEFAULT_AS_OF, DEFAULT_NOW, as_date, as_timestamp
from pantau.functions.rounding import percent_rounded
from pantau.functions.text import joined_sorted_distinct
from pantau.operators.pairs import spread_product
from pantau.operators.sequence import number_within_key
from pantau.operators.ids import assign_ids
from pantau.plans.access import first_children, teacher_guardian_links
from pantau.plans.job import job
from pantau.sources.tables import Tables


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _viewer_set(t: Tables, viewers, as_of) -> DataFrame:
    """Active viewer accounts: the given ids, or those who logged in within 30 days of ``as_of``."""
    acc = t.accounts.where(F.col("active"))
    if viewers is None:
        a = as_date(as_of)
        login_day = F.to_date("last_login")
        acc = acc.where((login_day >= F.lit(a - dt.timedelta(days=30))) & (login_day <= F.lit(a)))
    elif isinstance(viewers, DataFrame):
        acc = acc.join(viewers.select(F.col(viewers.columns[0]).alias("user_id")), "user_id", "left_semi")
    else:
        acc = acc.where(F.col("user_id").isin([int(v) for v in viewers]))
    return acc.select(F.col("user_id").alias("viewer_id"), F.col("role").alias("viewer_role"), "teacher_id")


@job
def inbox(t: Tables) -> DataFrame:
    """Every received message with sender, student name and the recipient's unread total."""
    senders = t.accounts.select(F.col("user_id").alias("sender_id"), F.col("name").alias("sender_name"),
                                F.col("role").alias("sender_role"))
    students = t.students.select("student_id", F.col("name").alias("student_name"))
    unread = (t.messages.where(F.col("is_read") == F.lit(False)).groupBy("recipient_id")
              .agg(F.count(F.lit(1)).alias("recipient_unread")))
    return (t.messages.join(senders, "sender_id", "left").join(students, "student_id", "left")
            .join(unread, "recipient_id", "left")
            .select("message_id", "recipient_id", "sender_id", "sender_name", "sender_role", "student_id",
                    "student_name", "subject", "body", "is_read", "created_at", _zero("recipient_unread")))


@job
def message_threads(t: Tables) -> DataFrame:
    """Every message in the unordered pair of accounts it connects, numbered within the pair by time."""
    m = t.messages.select("message_id", "sender_id", "recipient_id", "body", "is_read", "created_at",
                          F.least("sender_id", "recipient_id").alias("user_a"),
                          F.greatest("sender_id", "recipient_id").alias("user_b"))
    # Positions are numbered over range partitions, so a pair with a huge thread spans several tasks.
    numbered = number_within_key(m, ["user_a", "user_b"], ["created_at", "message_id"], "position", "message_id")
    senders = t.accounts.select(F.col("user_id").alias("sender_id"), F.col("name").alias("sender_name"))
    return (numbered.join(senders, "sender_id", "left")
            .select("user_a", "user_b", "position", "message_id", "sender_id", "sender_name", "body", "is_read",
                    "created_at"))


@job
def unread_backlog(t: Tables, now=DEFAULT_NOW) -> DataFrame:
    """Per account with unread messages: how many, from how many senders and how old the oldest is."""
    n = as_timestamp(now)
    agg = (t.messages.where(F.col("is_read") == F.lit(False)).groupBy("recipient_id")
           .agg(F.count(F.lit(1)).alias("unread"), F.countDistinct("sender_id").alias("senders"),
                F.min("created_at").alias("oldest_at")))
    acc = t.accounts.select(F.col("user_id").alias("recipient_id"), "role", "active")
    return agg.join(acc, "recipient_id", "left").select(
        "recipient_id", "role", "active", "unread", "senders", "oldest_at",
        F.datediff(F.lit(n.date()), F.to_date("oldest_at")).cast("int").alias("oldest_age_days"))


@job
def flatten_announcement_reads(t: Tables) -> DataFrame:
    """Read receipts nested in announcements as a flat table; the earliest read per reader is kept."""
    return (t.announcements.select("announcement_id", F.explode("reads").alias("r"))
            .groupBy("announcement_id", F.col("r.user_id").alias("user_id"))
            .agg(F.min("r.read_at").alias("read_at")))


def audiences(t: Tables) -> DataFrame:
    """Audience size of each announcement.

    For target 'wali' with a class: distinct active accounts linked to students
    currently in that class. Otherwise the active accounts of the target role,
    or all active accounts for 'semua'.
    """
    ann = t.announcements.select("announcement_id", "target_role", "class_id")
    active = t.accounts.where(F.col("active")).select("user_id", "role")
    per_role = active.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    everyone = active.agg(F.count(F.lit(1)).alias("n")).withColumn("role", F.lit("semua"))
    role_sizes = F.broadcast(per_role.unionByName(everyone))  # at most five rows
    class_guardians = (t.students.where(F.col("class_id").isNotNull()).select("student_id", "class_id")
                       .join(t.guardianships.select("student_id", "user_id"), "student_id")
                       .join(active.select("user_id"), "user_id", "left_semi")
                       .select("class_id", "user_id").distinct()
                       .groupBy("class_id").agg(F.count(F.lit(1)).alias("class_n")))
    by_class = (F.col("target_role") == "wali") & F.col("class_id").isNotNull()
    out = (ann.join(role_sizes, ann.target_role == role_sizes.role, "left").drop("role")
           .join(class_guardians, "class_id", "left"))
    return out.select("announcement_id", F.when(by_class, F.coalesce("class_n", F.lit(0)))
                      .otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("audience"))


@job
def announcement_reach(t: Tables) -> DataFrame:
    """Per sent announcement: audience size, distinct readers and the share of the audience that read it."""
    sent = t.announcements.where(F.col("status") == "Terkirim")
    readers = F.size(F.array_distinct(F.col("reads.user_id"))).cast("long")
    out = sent.select("announcement_id", "target_role", "class_id", readers.alias("readers")).join(
        audiences(t), "announcement_id", "left")
    return out.select("announcement_id", "target_role", "class_id", "audience", "readers",
                      percent_rounded("readers", "audience").alias("pct_read"))


def _receipts(announcements: DataFrame, per_list: int = 8) -> DataFrame:
    """``_key`` of :func:`_receipt_key` and ``_readers``: its readers dealt by hash over lists of about ``per_list``.

    Whether an account is among them then takes one short list, however many have read the announcement.
    """
    lists = F.greatest(F.lit(1), F.ceil(F.size("reads") / per_list)).cast("int")
    entry = lambda place, reader: F.struct(place.alias("_list"), reader.alias("reader"))
    # An entry without a reader keeps each list, also an empty one, in its place.
    entries = F.concat(F.transform("reads.user_id", lambda r: entry(_list_of(r, F.col("_lists")), r)),
                       F.transform(F.sequence(F.lit(0), F.col("_lists") - 1), lambda i: entry(i, F.lit(None).cast("long"))))
    each = announcements.withColumn("_lists", lists).select(_receipt_key().alias("_key"), F.explode(entries).alias("e"))
    return (each.groupBy("_key", "e._list").agg(F.collect_set("e.reader").alias("readers"))
            .groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("_list", "readers")))["readers"].alias("_readers")))


def _list_of(reader: F.Column, lists: F.Column) -> F.Column:
    return F.pmod(F.hash(reader), lists)


def _receipt_key() -> F.Column:
    return F.xxhash64("announcement_id", "reads")


@job
def announcement_feed(t: Tables, viewers=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active viewer, the sent announcements addressed to them with reads and audience size.

    The result has a row for each viewer and school-wide announcement. So all that belongs
    to an announcement is looked up before it meets its viewers, and these rows are never moved.
    """
    v = _viewer_set(t, viewers, as_of)
    sent = t.announcements.where(F.col("status") == "Terkirim")
    cls = t.school_classes.select("class_id", F.col("name").alias("class_name"))
    senders = t.accounts.select(F.col("user_id").alias("sender_id"), F.col("name").alias("sender_name"))
    # An unknown reader may be anyone: has_read is then NULL for those who are not listed.
    unlisted = F.when(~F.exists("reads.user_id", lambda r: r.isNull()), F.lit(False))
    roles = F.when(F.col("target_role") == "semua", F.array(*map(F.lit, ("admin", "kepsek", "guru", "wali")))).otherwise(F.array("target_role"))
    ann = (sent.withColumn("_key", _receipt_key()).join(_receipts(sent), "_key", "left")
           .join(cls, "class_id", "left").join(senders, "sender_id", "left").join(audiences(t), "announcement_id", "left")
           .select("announcement_id", "title", "body", "target_role", "class_id", "class_name", "sender_name", "created_at",
                   F.size(F.array_distinct("reads.user_id")).cast("long").alias("total_reads"), "audience", "_readers",
                   unlisted.alias("_unlisted"), F.explode(roles).alias("viewer_role")))
    # Guardians only see class announcements for a class one of their linked children is in now.
    by_class = (F.col("viewer_role") == "wali") & F.col("class_id").isNotNull()
    child_classes = (t.guardianships.select(F.col("user_id").alias("viewer_id"), "student_id")
                     .join(t.students.where(F.col("class_id").isNotNull()).select("student_id", "class_id"), "student_id")
                     .select("viewer_id", "class_id").distinct())
    guardians = v.where(F.col("viewer_role") == "wali").select("viewer_id").join(child_classes, "viewer_id")
    wide = spread_product(ann.where(~by_class), v.select("viewer_id", "viewer_role"), "announcement_id", "viewer_id", on=["viewer_role"])
    own_list = F.get("_readers", _list_of(F.col("viewer_id"), F.size("_readers")))
    has_read = F.array_contains(own_list, F.col("viewer_id")) | F.col("_unlisted")
    shown = lambda rows: rows.select("viewer_id", "announcement_id", "title", "body", "target_role", "class_id", "class_name", "sender_name",
                                     "created_at", "total_reads", has_read.alias("has_read"), "audience")
    return shown(wide).unionByName(shown(ann.where(by_class).join(guardians, "class_id")))


def _top_items(items: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("at").desc(), F.col("kind").asc(), F.col("source_id").desc())
    return (items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "kind", "source_id", "title",
                    "description", "at"))


def newest_unread(viewers: DataFrame, announcements: DataFrame, k: int, texts: tuple[str, ...] = ()) -> DataFrame:
    """For each ``viewer_id`` at least the ``k`` newest ``announcements`` that it has not read, if there are as many.

    Their ids and times are returned, and their columns ``texts``.

    Announcements are numbered from the newest. Who has read r of them finds k
    unread ones among the first k + r, so the rows looked at grow with viewers plus receipts, not with their product.
    """
    shown = ["announcement_id", "created_at", *texts]
    slim = announcements.select(*shown, F.col("reads.user_id").alias("_readers"), F.struct("created_at", "announcement_id").alias("_order"))
    numbered = assign_ids(slim, "_order", "_nth", 0)
    places = numbered.select(*shown, "_readers", (numbered.select(F.max("_nth")).scalar() - F.col("_nth") + 1).alias("_place"))
    read = places.select("_place", F.explode("_readers").alias("viewer_id")).distinct()
    counts = read.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("_read"))
    first = viewers.select("viewer_id").join(counts, "viewer_id", "left").select(
        "viewer_id", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("_read", F.lit(0)) + k)).alias("_place"))
    return first.join(read, ["viewer_id", "_place"], "left_anti").join(places, "_place").select("viewer_id", *shown)


@job
def teacher_notifications(t: Tables, k: int = 5) -> DataFrame:
    """Per active teacher, the newest ``k`` of unread messages and unread announcements for everyone or teachers."""
    teachers = t.accounts.where(F.col("active") & F.col("teacher_id").isNotNull()).select(
        F.col("user_id").alias("viewer_id"), F.lit("guru").alias("viewer_role"))
    msgs = (t.messages.where(F.col("is_read") == F.lit(False))
            .join(teachers.select(F.col("viewer_id").alias("recipient_id")), "recipient_id", "left_semi")
            .select(F.col("recipient_id").alias("user_id"), F.lit("pesan").alias("kind"),
                    F.col("message_id").alias("source_id"), F.coalesce("subject", F.lit("Pesan baru")).alias("title"),
                    F.col("body").alias("description"), F.col("created_at").alias("at")))
    sent = t.announcements.where((F.col("status") == "Terkirim") & F.col("target_role").isin("semua", "guru"))
    ann = newest_unread(teachers, sent, k).select(
        F.col("viewer_id").alias("user_id"), F.lit("pengumuman").alias("kind"), F.col("announcement_id").alias("source_id"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("description"), F.col("created_at").alias("at"))
    top = _top_items(msgs.unionByName(ann), k)
    # Texts of announcements are looked up for the items kept.
    texts = sent.select(F.lit("pengumuman").alias("kind"), F.col("announcement_id").alias("source_id"), F.col("title").alias("_title"), "body")
    return top.join(texts, ["kind", "source_id"], "left").select(
        "user_id", "rank", "kind", "source_id", F.coalesce("_title", "title").alias("title"), F.coalesce("body", "description").alias("description"), "at")


@job
def guardian_notifications(t: Tables, k: int = 5, now=DEFAULT_NOW) -> DataFrame:
    """Per guardian with a child, the newest ``k`` of unread messages, recent unread announcements and recent reports.

    Announcements count when sent in the last 24 hours to everyone or to
    guardians, either school-wide or for the first child's class; reports when
    made in the last 24 hours and shown to the guardian by ``report_catalog``.
    """
    from pantau.plans.activity import report_catalog

    n = as_timestamp(now)
    guardians = (first_children(t).select(F.col("user_id").alias("viewer_id"), F.col("class_id").alias("child_class"))
                 .join(t.accounts.where(F.col("role") == "wali").select(F.col("user_id").alias("viewer_id")),
                       "viewer_id", "left_semi"))
    msgs = (t.messages.where(F.col("is_read") == F.lit(False))
            .join(guardians.select(F.col("viewer_id").alias("recipient_id")), "recipient_id", "left_semi")
            .select(F.col("recipient_id").alias("user_id"), F.lit("pesan").alias("kind"),
                    F.col("message_id").alias("source_id"),
                    F.coalesce("subject", F.lit("Pesan baru dari guru")).alias("title"),
                    F.col("body").alias("description"), F.col("created_at").alias("at")))
    recent = F.col("created_at") >= F.lit(n - dt.timedelta(hours=24))
    sent = t.announcements.where((F.col("status") == "Terkirim") & recent & F.col("target_role").isin("semua", "wali"))
    unread = ~F.coalesce(F.array_contains(F.col("reads.user_id"), F.col("viewer_id")), F.lit(False))
    in_class = sent.join(guardians, sent.class_id == guardians.child_class).where(unread)
    wide = newest_unread(guardians, sent.where(F.col("class_id").isNull()), k, ("title", "body"))
    ann = wide.unionByName(in_class.select(*wide.columns))
    ann = ann.select(F.col("viewer_id").alias("user_id"), F.lit("pengumuman").alias("kind"),
                     F.col("announcement_id").alias("source_id"), "title", F.col("body").alias("description"),
                     F.col("created_at").alias("at"))
    reports = (report_catalog.frame(t).where(recent & (F.col("viewer_role") == "wali"))
               .join(guardians.select("viewer_id"), "viewer_id", "left_semi")
               .select(F.col("viewer_id").alias("user_id"), F.lit("laporan").alias("kind"),
                       F.col("report_id").alias("source_id"), "title", F.col("period").alias("description"),
                       F.col("created_at").alias("at")))
    return _top_items(msgs.unionByName(ann).unionByName(reports), k)


@job
def contacts(t: Tables, viewers=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active viewer, the accounts they may message with unread count, last message and children."""
    v = _viewer_set(t, viewers, as_of)
    active = t.accounts.where(F.col("active")).select(F.col("user_id").alias("contact_id"),
                                                      F.col("role").alias("contact_role"))
    tgp = teacher_guardian_links(t)
    gurus = v.where(F.col("viewer_role") == "guru").select("viewer_id", "viewer_role")
    walis = v.where(F.col("viewer_role") == "wali").select("viewer_id", "viewer_role")
    others = v.where(~F.col("viewer_role").isin("guru", "wali")).select("viewer_id", "viewer_role")
    guru_guardians = (gurus.join(tgp.withColumnRenamed("teacher_user_id", "viewer_id"), "viewer_id")
                      .select("viewer_id", "viewer_role", F.col("guardian_user_id").alias("contact_id"))
                      .join(active.where(F.col("contact_role") == "wali").select("contact_id"), "contact_id",
                            "left_semi"))
    m = t.messages.select("sender_id", "recipient_id")
    exchanged = (m.select(F.col("sender_id").alias("viewer_id"), F.col("recipient_id").alias("contact_id"))
                 .unionByName(m.select(F.col("recipient_id").alias("viewer_id"),
                                       F.col("sender_id").alias("contact_id"))).distinct())
    guru_msgs = gurus.join(exchanged, "viewer_id")
    wali_teachers = (walis.join(tgp.withColumnRenamed("guardian_user_id", "viewer_id"), "viewer_id")
                     .select("viewer_id", "viewer_role", F.col("teacher_user_id").alias("contact_id"))
                     .join(active.where(F.col("contact_role") == "guru").select("contact_id"), "contact_id",
                           "left_semi"))
    everyone = spread_product(others, active.select("contact_id"), "viewer_id", "contact_id")
    pairs = (guru_guardians.unionByName(guru_msgs).unionByName(wali_teachers).unionByName(everyone)
             .select("viewer_id", "viewer_role", "contact_id").distinct()
             .where(F.col("viewer_id") != F.col("contact_id"))
             .join(active.select("contact_id"), "contact_id", "left_semi"))
    # Message statistics per unordered pair and per direction.
    msg = t.messages.select("sender_id", "recipient_id", "body", "created_at", "message_id", "is_read")
    last = (msg.groupBy(F.least("sender_id", "recipient_id").alias("_a"),
                        F.greatest("sender_id", "recipient_id").alias("_z"))
            .agg(F.max_by(F.struct("body", "created_at"), F.struct("created_at", "message_id")).alias("_last")))
    unread = (msg.where(F.col("is_read") == F.lit(False))
              .groupBy(F.col("sender_id").alias("contact_id"), F.col("recipient_id").alias("viewer_id"))
              .agg(F.count(F.lit(1)).alias("unread")))
    # Children linked to the contact, limited by the viewer's or the contact's classes.
    links = (t.guardianships.select(F.col("user_id").alias("contact_id"), "student_id").distinct()
             .join(t.students.select("student_id", F.col("name").alias("child"), "class_id"), "student_id"))
    teacher_classes = (t.accounts.where(F.col("teacher_id").isNotNull()).select("user_id", "teacher_id")
                       .join(t.class_teachers.select("teacher_id", "class_id"), "teacher_id")
                       .select("user_id", "class_id").distinct())
    pc = pairs.join(links, "contact_id")
    guru_ok = pc.where(F.col("viewer_role") == "guru").join(
        teacher_classes.withColumnRenamed("user_id", "viewer_id"), ["viewer_id", "class_id"], "left_semi")
    wali_ok = pc.where(F.col("viewer_role") == "wali").join(
        teacher_classes.withColumnRenamed("user_id", "contact_id"), ["contact_id", "class_id"], "left_semi")
    other_ok = pc.where(~F.col("viewer_role").isin("guru", "wali"))
    children = (guru_ok.unionByName(wali_ok).unionByName(other_ok).groupBy("viewer_id", "contact_id")
                .agg(joined_sorted_distinct(F.col("child")).alias("child_names")))
    acc = t.accounts.select(F.col("user_id").alias("contact_id"), "name", "role", "photo")
    out = (pairs.join(acc, "contact_id", "left")
           .join(last, (F.least("viewer_id", "contact_id") == last._a)
                 & (F.greatest("viewer_id", "contact_id") == last._z), "left")
           .join(unread, ["viewer_id", "contact_id"], "left")
           .join(children, ["viewer_id", "contact_id"], "left"))
    return out.select("viewer_id", "contact_id", "name", "role", "photo", _zero("unread"),
                      F.col("_last.body").alias("last_message"), F.col("_last.created_at").alias("last_message_at"),
                      "child_names")


__all__ = ["inbox", "message_threads", "unread_backlog", "flatten_announcement_reads", "announcement_reach",
           "announcement_feed", "teacher_notifications", "guardian_notifications", "contacts", "audiences"]
