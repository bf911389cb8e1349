"""Period reads of a month-partitioned copy after a table was replaced."""

from __future__ import annotations

from pantau.functions.periods import month_period
from pantau.sources.sinks import write_by_month
from pantau.sources.tables import load_tables


def test_a_replaced_fact_table_is_used_for_periods(spark, small_dir, scratch_dir):
    write_by_month(load_tables(spark, small_dir).attendance, f"{scratch_dir}/attendance.parquet")
    t = load_tables(spark, scratch_dir)
    march = month_period(3, 2025)
    assert t.fact("attendance", march).count() > 0
    assert t.replace(attendance=t.attendance.limit(0)).fact("attendance", march).count() == 0
