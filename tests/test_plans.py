"""Physical plan checks: no Python in batch reports, filters pushed into scans, no cartesian products."""

from __future__ import annotations

import importlib

import pytest

from pantau import load_tables

MODULES = ["access", "rosters", "progress", "attendance", "dashboards", "messaging", "learning_plans", "activity",
           "quality"]


def reports():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"pantau.plans.{mod}")
        for name in dir(m):
            fn = getattr(m, name)
            if hasattr(fn, "frame") and fn.__module__ == m.__name__:
                out.append((f"{mod}.{name}", fn))
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", reports())
def test_batch_plan_has_no_python_or_cartesian(spark, small_dir, name, fn):
    text = plan_text(fn(load_tables(spark, small_dir)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_month_filter_reaches_the_scan(spark, small_dir):
    from pantau.plans import progress

    text = plan_text(progress.student_recap(load_tables(spark, small_dir), month=3, year=2025))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2025-03-01), LessThan(day,2025-04-01)" in text \
        or ("GreaterThanOrEqual(day,2025-03-01)" in text and "LessThan(day,2025-04-01)" in text)


def test_month_partitions_are_pruned(spark, small_dir, scratch_dir):
    import os

    from pantau.plans import progress, quality
    from tests.oracle import assert_same_rows

    copies = os.path.join(scratch_dir, "copies")
    quality.write_typed_copies(load_tables(spark, small_dir), copies)
    df = progress.student_recap(load_tables(spark, copies), month=3, year=2025)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text
    with open(os.path.join(os.path.dirname(__file__), "..", "pantau", "plans", "sql", "student_recap.sql")) as fh:
        assert_same_rows(df, small_dir, fh.read())
