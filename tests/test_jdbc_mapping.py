"""Round trip of the database mapping: tables laid out as the operational database stores them
are read back through the loader's statements (run here by Spark SQL instead of a database)."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantau import load_tables
from pantau.sources import jdbc
from pantau.sources.schemas import TABLE_NAMES


def operational_views(spark, t):
    """Register the snapshot in the database's own layout as temporary views."""
    a = t.accounts
    a.select("user_id", F.col("name").alias("nama"), "email", "role", F.col("phone").alias("no_hp"),
             F.col("photo").alias("foto"), F.col("active").alias("is_aktif"), "last_login", "login_ip", "created_at",
             "updated_at").createOrReplaceTempView("users")
    a.where(F.col("teacher_id").isNotNull()).select(
        F.col("teacher_id").alias("guru_id"), "user_id", F.col("staff_no").alias("nip"),
        F.col("specialty").alias("spesialisasi"), F.col("joined_on").alias("tgl_bergabung")).createOrReplaceTempView("guru")
    c = t.school_classes
    c.select(F.col("class_id").alias("kelas_id"), F.col("name").alias("nama_kelas"), F.col("level_id").alias("tingkat_id"),
             F.col("school_year").alias("tahun_ajaran"), F.col("capacity").alias("kapasitas"),
             F.col("active").alias("is_aktif"), "created_at").createOrReplaceTempView("kelas")
    c.select(F.col("level_id").alias("tingkat_id"), F.col("level_name").alias("nama")).distinct() \
        .createOrReplaceTempView("tingkat")
    t.class_teachers.select("id", F.col("class_id").alias("kelas_id"), F.col("teacher_id").alias("guru_id"),
                            F.col("homeroom").alias("is_wali_kelas")).createOrReplaceTempView("kelas_guru")
    t.students.select(F.col("student_id").alias("siswa_id"), F.col("student_no").alias("nisn"),
                      F.col("name").alias("nama"), F.col("birth_date").alias("tgl_lahir"),
                      F.col("gender").alias("jenis_kelamin"), F.col("address").alias("alamat"),
                      F.col("special_need").alias("kebutuhan_khusus"), F.col("class_id").alias("kelas_id"),
                      F.col("entry_year").alias("tahun_masuk"), F.col("photo").alias("foto"),
                      F.col("active").alias("is_aktif"), "created_at", "updated_at").createOrReplaceTempView("siswa")
    t.guardianships.select(F.col("link_id").alias("wali_id"), F.col("student_id").alias("siswa_id"), "user_id",
                           F.col("relationship").alias("hubungan"), F.col("is_primary").alias("is_primer"),
                           "created_at").createOrReplaceTempView("wali_siswa")
    t.aspects.select(F.col("aspect_id").alias("aspek_id"), F.col("name").alias("nama"), F.col("code").alias("kode"),
                     F.col("description").alias("deskripsi"), F.col("weight").alias("bobot"),
                     F.col("active").alias("is_aktif")).createOrReplaceTempView("aspek_perkembangan")
    t.assessments.select(F.col("assessment_id").alias("perkembangan_id"), F.col("student_id").alias("siswa_id"),
                         F.col("teacher_id").alias("guru_id"), F.col("day").alias("tanggal"),
                         F.col("aspect_id").alias("aspek_id"), F.col("score").alias("capaian"),
                         F.col("note").alias("catatan"), "created_at", "updated_at") \
        .createOrReplaceTempView("perkembangan_harian")
    t.attendance.select(F.col("attendance_id").alias("absensi_id"), F.col("student_id").alias("siswa_id"),
                        F.col("class_id").alias("kelas_id"), F.col("day").alias("tanggal"), "status",
                        F.col("remark").alias("keterangan"), F.col("recorded_by").alias("dicatat_oleh"),
                        "created_at").createOrReplaceTempView("absensi")
    p = t.plans
    p.select(F.col("plan_id").alias("ppi_id"), F.col("student_id").alias("siswa_id"), F.col("teacher_id").alias("guru_id"),
             "semester", F.col("school_year").alias("tahun_ajaran"), F.col("strengths").alias("potensi"),
             F.col("barriers").alias("hambatan"), F.col("target_main").alias("target_utama"),
             F.col("target_academic").alias("target_akademik"), F.col("target_motor").alias("target_motorik"),
             F.col("target_communication").alias("target_komunikasi"),
             F.col("target_self_care").alias("target_bina_diri"), F.col("target_social").alias("target_sosial"),
             F.col("target_behavior").alias("target_perilaku"), "status", "created_at", "updated_at") \
        .createOrReplaceTempView("ppi")
    p.select(F.col("plan_id").alias("ppi_id"), F.explode("goals").alias("g")).select(
        F.col("g.id").alias("id"), "ppi_id", F.col("g.aspect_id").alias("aspek_id"), F.col("g.target").alias("target"),
        F.col("g.progress").alias("progress"), F.col("g.status").alias("status"), F.col("g.note").alias("catatan"),
        F.col("g.updated_at").alias("updated_at")).createOrReplaceTempView("ppi_detail")
    t.messages.select(F.col("message_id").alias("pesan_id"), F.col("sender_id").alias("pengirim_id"),
                      F.col("recipient_id").alias("penerima_id"), F.col("student_id").alias("siswa_id"),
                      F.col("subject").alias("subjek"), F.col("body").alias("isi"), F.col("is_read").alias("is_dibaca"),
                      F.col("read_at").alias("dibaca_pada"), "created_at").createOrReplaceTempView("pesan")
    n = t.announcements
    n.select(F.col("announcement_id").alias("pengumuman_id"), F.col("sender_id").alias("pengirim_id"),
             F.col("title").alias("judul"), F.col("body").alias("isi"), "target_role",
             F.col("class_id").alias("kelas_id"), "status", "created_at").createOrReplaceTempView("pengumuman")
    n.select(F.col("announcement_id").alias("pengumuman_id"), F.posexplode("reads").alias("pos", "r")).select(
        (F.col("pengumuman_id") * 10000 + F.col("pos")).alias("id"), "pengumuman_id", F.col("r.user_id").alias("user_id"),
        F.col("r.read_at").alias("dibaca_pada")).createOrReplaceTempView("pengumuman_read")
    t.activity_log.select("id", "user_id", F.col("action").alias("aksi"), "detail", "ip_address", "created_at") \
        .createOrReplaceTempView("log_aktivitas")


def test_statements_round_trip(spark, small_dir, monkeypatch):
    t = load_tables(spark, small_dir)
    operational_views(spark, t)
    monkeypatch.setattr(jdbc, "read_statement", lambda spark_, url, props, statement, id_col, partitions=1:
                        spark_.sql(statement))
    back = jdbc.load_tables_jdbc(spark, "jdbc:unused", {}, partitions=4)
    for name in TABLE_NAMES:
        want, got = t.table(name), back.table(name)
        if name == "plans":
            want = want.withColumn("goals", F.array_sort("goals"))
            got = got.withColumn("goals", F.array_sort("goals"))
        if name == "announcements":
            want = want.withColumn("reads", F.array_sort("reads"))
            got = got.withColumn("reads", F.array_sort("reads"))
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0, name
