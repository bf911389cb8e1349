"""Reading the school tables straight from the school's relational database over JDBC.

The operational database keeps one table per entity with Indonesian column
names; the statements below select each of our tables from it (teacher
profiles joined to their accounts, class levels joined to classes), so the
database does the renaming and joining. Goals of learning plans and read
receipts of announcements live in child tables; they are read in parallel and
nested per parent with Spark.

Large tables are read in parallel slices of their numeric id: the id range
is fetched first (one small query) and split into ``partitions`` slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.sources.schemas import SCHEMAS
from pantau.sources.tables import Tables, check_schema

# Statement selecting each table from the operational database, with the id column used to slice reads.
STATEMENTS: dict[str, tuple[str, str]] = {
    "aspects": ("SELECT aspek_id AS aspect_id, nama AS name, kode AS code, deskripsi AS description, "
                "bobot AS weight, is_aktif AS active FROM aspek_perkembangan", "aspect_id"),
    "accounts": ("SELECT u.user_id, u.nama AS name, u.email, u.role, u.no_hp AS phone, u.foto AS photo, "
                 "u.is_aktif AS active, u.last_login, u.login_ip, u.created_at, u.updated_at, g.guru_id AS teacher_id, "
                 "g.nip AS staff_no, g.spesialisasi AS specialty, g.tgl_bergabung AS joined_on "
                 "FROM users u LEFT JOIN guru g ON g.user_id = u.user_id", "user_id"),
    "school_classes": ("SELECT k.kelas_id AS class_id, k.nama_kelas AS name, k.tingkat_id AS level_id, "
                       "t.nama AS level_name, k.tahun_ajaran AS school_year, k.kapasitas AS capacity, "
                       "k.is_aktif AS active, k.created_at FROM kelas k LEFT JOIN tingkat t ON t.tingkat_id = k.tingkat_id",
                       "class_id"),
    "class_teachers": ("SELECT id, kelas_id AS class_id, guru_id AS teacher_id, is_wali_kelas AS homeroom "
                       "FROM kelas_guru", "id"),
    "students": ("SELECT siswa_id AS student_id, nisn AS student_no, nama AS name, tgl_lahir AS birth_date, "
                 "jenis_kelamin AS gender, alamat AS address, kebutuhan_khusus AS special_need, kelas_id AS class_id, "
                 "tahun_masuk AS entry_year, foto AS photo, is_aktif AS active, created_at, updated_at FROM siswa",
                 "student_id"),
    "guardianships": ("SELECT wali_id AS link_id, siswa_id AS student_id, user_id, hubungan AS relationship, "
                      "is_primer AS is_primary, created_at FROM wali_siswa", "link_id"),
    "assessments": ("SELECT perkembangan_id AS assessment_id, siswa_id AS student_id, guru_id AS teacher_id, "
                    "tanggal AS day, aspek_id AS aspect_id, capaian AS score, catatan AS note, created_at, updated_at "
                    "FROM perkembangan_harian", "assessment_id"),
    "attendance": ("SELECT absensi_id AS attendance_id, siswa_id AS student_id, kelas_id AS class_id, tanggal AS day, "
                   "status, keterangan AS remark, dicatat_oleh AS recorded_by, created_at FROM absensi",
                   "attendance_id"),
    "plans": ("SELECT ppi_id AS plan_id, siswa_id AS student_id, guru_id AS teacher_id, semester, "
              "tahun_ajaran AS school_year, potensi AS strengths, hambatan AS barriers, target_utama AS target_main, "
              "target_akademik AS target_academic, target_motorik AS target_motor, "
              "target_komunikasi AS target_communication, target_bina_diri AS target_self_care, "
              "{legacy} status, created_at, updated_at FROM ppi", "plan_id"),
    "plan_goals": ("SELECT id, ppi_id AS plan_id, aspek_id AS aspect_id, target, progress, status, "
                   "catatan AS note, updated_at FROM ppi_detail", "id"),
    "messages": ("SELECT pesan_id AS message_id, pengirim_id AS sender_id, penerima_id AS recipient_id, "
                 "siswa_id AS student_id, subjek AS subject, isi AS body, is_dibaca AS is_read, "
                 "dibaca_pada AS read_at, created_at FROM pesan", "message_id"),
    "announcements": ("SELECT pengumuman_id AS announcement_id, pengirim_id AS sender_id, judul AS title, isi AS body, "
                      "target_role, kelas_id AS class_id, status, created_at FROM pengumuman", "announcement_id"),
    "announcement_reads": ("SELECT id, pengumuman_id AS announcement_id, user_id, dibaca_pada AS read_at "
                           "FROM pengumuman_read", "id"),
    "activity_log": ("SELECT id, user_id, aksi AS action, detail, ip_address, created_at FROM log_aktivitas", "id"),
}

# Older plan tables still carry the social and behaviour targets; newer ones do not.
LEGACY_PLAN_COLUMNS = "target_sosial AS target_social, target_perilaku AS target_behavior,"
NO_LEGACY_PLAN_COLUMNS = "CAST(NULL AS CHAR) AS target_social, CAST(NULL AS CHAR) AS target_behavior,"


def read_statement(spark: SparkSession, url: str, properties: dict, statement: str, id_col: str,
                   partitions: int = 1) -> DataFrame:
    """Read the rows of ``statement`` in ``partitions`` parallel slices of ``id_col``."""
    source = f"({statement}) src"
    if partitions <= 1:
        return spark.read.jdbc(url, source, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {source}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=properties)
    return spark.read.jdbc(url, source, column=id_col, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=properties)


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables_jdbc(spark: SparkSession, url: str, properties: dict, partitions: int = 8,
                     legacy_plan_columns: bool = True) -> Tables:
    """The twelve school tables read from the operational database, typed and checked."""
    frames: dict[str, DataFrame] = {}
    for name in ("aspects", "accounts", "school_classes", "class_teachers", "students", "guardianships",
                 "assessments", "attendance", "messages", "activity_log"):
        statement, id_col = STATEMENTS[name]
        frames[name] = _typed(read_statement(spark, url, properties, statement, id_col, partitions), name)

    statement, id_col = STATEMENTS["plans"]
    legacy = LEGACY_PLAN_COLUMNS if legacy_plan_columns else NO_LEGACY_PLAN_COLUMNS
    plans = read_statement(spark, url, properties, statement.format(legacy=legacy), id_col, partitions)
    statement, id_col = STATEMENTS["plan_goals"]
    goals = read_statement(spark, url, properties, statement, id_col, partitions)
    nested_goals = goals.groupBy("plan_id").agg(F.collect_list(F.struct(
        "id", "aspect_id", "target", "progress", "status", "note", "updated_at")).alias("goals"))
    goal_type = SCHEMAS["plans"]["goals"].dataType
    plans = plans.join(nested_goals, "plan_id", "left").withColumn(
        "goals", F.coalesce(F.col("goals").cast(goal_type), F.array().cast(goal_type)))
    frames["plans"] = _typed(plans, "plans")

    statement, id_col = STATEMENTS["announcements"]
    ann = read_statement(spark, url, properties, statement, id_col, partitions)
    statement, id_col = STATEMENTS["announcement_reads"]
    reads = read_statement(spark, url, properties, statement, id_col, partitions)
    nested_reads = reads.groupBy("announcement_id").agg(F.collect_list(F.struct("user_id", "read_at")).alias("reads"))
    read_type = SCHEMAS["announcements"]["reads"].dataType
    ann = ann.join(nested_reads, "announcement_id", "left").withColumn(
        "reads", F.coalesce(F.col("reads").cast(read_type), F.array().cast(read_type)))
    frames["announcements"] = _typed(ann, "announcements")
    for name, df in frames.items():
        check_schema(name, df)
    return Tables.from_frames(spark, frames)
