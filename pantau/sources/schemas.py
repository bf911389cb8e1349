"""Declared schemas of the twelve school tables.

Ids are 64-bit integers, timestamps carry no zone (school local time). The
schemas are applied on read and a file that disagrees fails the job instead
of being coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, S, I, B, D, TS = LongType(), StringType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GOAL = _schema(
    ("id", L), ("aspect_id", L), ("target", S), ("progress", I), ("status", S), ("note", S), ("updated_at", TS)
)
READ_RECEIPT = _schema(("user_id", L), ("read_at", TS))

SCHEMAS: dict[str, StructType] = {
    "aspects": _schema(
        ("aspect_id", L), ("name", S), ("code", S), ("description", S), ("weight", I), ("active", B)
    ),
    "accounts": _schema(
        ("user_id", L), ("name", S), ("email", S), ("role", S), ("phone", S), ("photo", S), ("active", B),
        ("last_login", TS), ("login_ip", S), ("created_at", TS), ("updated_at", TS), ("teacher_id", L),
        ("staff_no", S), ("specialty", S), ("joined_on", D),
    ),
    "school_classes": _schema(
        ("class_id", L), ("name", S), ("level_id", L), ("level_name", S), ("school_year", S), ("capacity", I),
        ("active", B), ("created_at", TS),
    ),
    "class_teachers": _schema(("id", L), ("class_id", L), ("teacher_id", L), ("homeroom", B)),
    "students": _schema(
        ("student_id", L), ("student_no", S), ("name", S), ("birth_date", D), ("gender", S), ("address", S),
        ("special_need", S), ("class_id", L), ("entry_year", I), ("photo", S), ("active", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "guardianships": _schema(
        ("link_id", L), ("student_id", L), ("user_id", L), ("relationship", S), ("is_primary", B),
        ("created_at", TS),
    ),
    "assessments": _schema(
        ("assessment_id", L), ("student_id", L), ("teacher_id", L), ("day", D), ("aspect_id", L), ("score", I),
        ("note", S), ("created_at", TS), ("updated_at", TS),
    ),
    "attendance": _schema(
        ("attendance_id", L), ("student_id", L), ("class_id", L), ("day", D), ("status", S), ("remark", S),
        ("recorded_by", L), ("created_at", TS),
    ),
    "plans": _schema(
        ("plan_id", L), ("student_id", L), ("teacher_id", L), ("semester", S), ("school_year", S),
        ("strengths", S), ("barriers", S), ("target_main", S), ("target_academic", S), ("target_motor", S),
        ("target_communication", S), ("target_self_care", S), ("target_social", S), ("target_behavior", S),
        ("status", S), ("created_at", TS), ("updated_at", TS), ("goals", ArrayType(GOAL, True)),
    ),
    "messages": _schema(
        ("message_id", L), ("sender_id", L), ("recipient_id", L), ("student_id", L), ("subject", S), ("body", S),
        ("is_read", B), ("read_at", TS), ("created_at", TS),
    ),
    "announcements": _schema(
        ("announcement_id", L), ("sender_id", L), ("title", S), ("body", S), ("target_role", S), ("class_id", L),
        ("status", S), ("created_at", TS), ("reads", ArrayType(READ_RECEIPT, True)),
    ),
    "activity_log": _schema(
        ("id", L), ("user_id", L), ("action", S), ("detail", S), ("ip_address", S), ("created_at", TS)
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables of the school office. A snapshot may lack them; they then count as empty.
OFFICE_TABLES: dict[str, StructType] = {
    "settings": _schema(("setting_id", L), ("key", S), ("value", S), ("description", S), ("updated_at", TS)),
    "calendar": _schema(
        ("event_id", L), ("title", S), ("description", S), ("day", D), ("start_time", S), ("end_time", S),
        ("location", S), ("kind", S), ("created_by", L), ("created_at", TS),
    ),
    "reports": _schema(
        ("report_id", L), ("title", S), ("kind", S), ("period", S), ("class_id", L), ("created_by", L),
        ("file_path", S), ("student_count", I), ("class_count", I), ("status", S), ("created_at", TS),
    ),
    # Submitted forms and edits that wait to be applied, in order of their id; each kind uses some of the columns.
    "changes": _schema(
        ("change_id", L), ("kind", S), ("actor_id", L), ("day", S), ("class_id", L), ("student_id", L),
        ("attendance_list", ArrayType(_schema(("student_id", L), ("status", S), ("remark", S)), True)),
        ("score_list", ArrayType(_schema(("aspect_id", L), ("score", I), ("note", S)), True)),
        ("user_id", L), ("name", S), ("email", S), ("phone", S), ("active", B), ("student_no", S), ("birth_date", D),
        ("gender", S), ("address", S), ("special_need", S), ("entry_year", I), ("guardian_id", L), ("relationship", S),
        ("capacity", I), ("homeroom_sent", B), ("homeroom_teacher_id", L), ("plan_id", L), ("target_main", S),
        ("target_academic", S), ("target_motor", S), ("target_communication", S), ("target_self_care", S), ("status", S),
        ("goals", ArrayType(_schema(("id", L), ("aspect_id", L), ("target", S), ("progress", I), ("status", S), ("note", S)), True)),
    ),
}
SCHEMAS.update(OFFICE_TABLES)

# Fact tables are written partitioned by the month of this date column.
FACT_DAY_COLUMN: dict[str, str] = {"assessments": "day", "attendance": "day"}

# Allowed values of the enumerated columns, in declaration order.
ROLES = ("admin", "kepsek", "guru", "wali")
STATUSES = ("Hadir", "Sakit", "Izin", "Alpha")
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("accounts", "role"): ROLES,
    ("accounts", "specialty"): ("Guru Kelas", "Terapis", "Guru Mapel"),
    ("students", "gender"): ("L", "P"),
    ("guardianships", "relationship"): ("Ayah", "Ibu", "Wali"),
    ("attendance", "status"): STATUSES,
    ("plans", "status"): ("Aktif", "Selesai", "Draft"),
    ("announcements", "target_role"): ("semua", "guru", "wali", "kepsek"),
    ("announcements", "status"): ("Draft", "Terkirim"),
}


def simple_string(dtype) -> str:
    """Type text used when comparing a file's schema with the declared one."""
    return dtype.simpleString()
