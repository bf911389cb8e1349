"""Exact rounding, band edges and report periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pantau.functions import bands, periods, rounding, text


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_exact_rounding_beats_floating_point(spark):
    assert one(spark, rounding.percent_rounded(F.lit(23), F.lit(40))) == 58
    assert one(spark, rounding.percent_rounded(F.lit(23), F.lit(40), 1)) == 57.5
    assert one(spark, rounding.mean_rounded(F.lit(149), F.lit(2))) == 75
    assert one(spark, rounding.mean_rounded(F.lit(-5), F.lit(2))) == -3
    assert one(spark, rounding.mean_rounded(F.lit(7), F.lit(0))) is None
    assert one(spark, rounding.mean_rounded(F.lit(None).cast("long"), F.lit(0))) is None


def test_rounded_mean_band_against_unrounded_class_band(spark):
    # Scores 74 and 75: shown as 75, child band on the rounded value, class band on 74.5.
    assert one(spark, bands.child_band(rounding.mean_rounded(F.lit(149), F.lit(2)))) == "Berkembang"
    assert one(spark, bands.class_band_exact(F.lit(149), F.lit(2))) == "Cukup"


def test_aspect_band_edges(spark):
    got = [one(spark, bands.aspect_band(F.lit(v).cast("long"))) for v in (59, 60, 79, 80, None)]
    assert got == ["Perlu Latihan", "Cukup", "Cukup", "Baik", "-"]


def test_teacher_band_on_unrounded_ratio(spark):
    assert one(spark, bands.teacher_band_exact(F.lit(9), F.lit(10))) == "Baik"
    assert one(spark, bands.teacher_band_exact(F.lit(89), F.lit(100))) == "Cukup"
    assert one(spark, bands.teacher_band_exact(F.lit(5), F.lit(0))) == "Perlu Perhatian"


def test_status_normalisation(spark):
    got = [one(spark, text.canonical_status(F.lit(v))) for v in ("hadir", "Alpha ", " SAKIT", "Terlambat", None)]
    assert got == ["Hadir", "Alpha", "Sakit", None, None]


def test_leading_digits(spark):
    assert one(spark, text.leading_int(F.lit("12abc"))) == 12
    assert one(spark, text.leading_int(F.lit("abc"))) is None


def test_periods():
    assert periods.month_bounds(12, 2024) == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    assert periods.school_year_bounds("2024/2025") == (dt.date(2024, 7, 1), dt.date(2025, 6, 30))
    assert periods.months_back(dt.date(2025, 3, 31), 1) == dt.date(2025, 2, 28)
    assert periods.months_back(dt.date(2025, 3, 31), 5) == dt.date(2024, 10, 31)


def test_rounding_matches_exact_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(1, 10 ** 6)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "n long, d long")
        got = df.select(rounding.round_ratio("n", "d").alias("r0"), rounding.round_ratio("n", "d", 1).alias("r1"),
                        rounding.round_ratio(F.col("n"), F.col("d")).alias("c0")).collect()
        for (n, d), row in zip(rows, got):
            exact = Decimal(n) / Decimal(d)
            assert row.r0 == int(exact.quantize(Decimal(1), rounding=ROUND_HALF_UP))
            assert row.c0 == row.r0
            assert row.r1 == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))

    check()
