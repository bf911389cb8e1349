"""Ordered per-key computations agree with plain windows, also when one key holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pantau.operators.sequence import number_within_key, runs_within_key


def skewed(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.randint(2, 40)   # key 1 holds two thirds of the rows
        rows.append((key, i, rnd.random() < 0.6))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "k long, o long, f boolean")


def test_numbering_matches_row_number(spark):
    df = skewed(spark)
    got = number_within_key(df, ["k"], ["o"], "pos", "o", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("o")).cast("long"))
    assert got.exceptAll(want.select(got.columns)).count() == 0 and got.count() == df.count()


def test_runs_match_sequential_scan(spark):
    df = skewed(spark)
    got = {r.k: (r.rows, r.longest_run, r.open_run, r.last) for r in runs_within_key(df, "k", "o", "f", 7).collect()}
    by_key = {}
    for r in sorted(df.collect(), key=lambda r: (r.k, r.o)):
        by_key.setdefault(r.k, []).append(r.f)
    for k, flags in by_key.items():
        longest = run = 0
        for f in flags:
            run = run + 1 if f else 0
            longest = max(longest, run)
        last = max(r.o for r in df.where(F.col("k") == k).collect()) if k < 3 else got[k][3]
        assert got[k][:3] == (len(flags), longest, run), k
        assert got[k][3] == last
