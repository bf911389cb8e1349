"""Building blocks against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantau.operators.ids import assign_ids
from pantau.operators.pairs import spread_product


def test_spread_product_equals_all_pairs(spark):
    left = spark.createDataFrame([(i,) for i in range(3)], "a long")
    right = spark.range(0, 500).select(F.col("id").alias("b"))
    got = spread_product(left, right, "a", "b")
    brute = left.crossJoin(right)  # the plain product, as the reference answer
    assert got.count() == 1500
    assert got.exceptAll(brute.select(got.columns)).count() == 0


def test_spread_product_spreads_two_large_sides(spark):
    left, right = spark.range(0, 400).withColumnRenamed("id", "a"), spark.range(0, 300).withColumnRenamed("id", "b")
    width = 4
    spark.conf.set("spark.sql.shuffle.partitions", str(width * width))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in spread_product(left, right, "a", "b").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 400 * 300
    assert len(sizes) > width and max(sizes) < sum(sizes) / 2


def test_new_ids_of_a_large_batch_are_consecutive(spark, scratch_dir):
    n = 3_000_000
    rows = spark.range(0, n, 1, 16).select(F.xxhash64("id").alias("seq"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assign_ids(rows, "seq", "new_id", 100, partitions=16).select("seq", "new_id").write.parquet(f"{scratch_dir}/ids")
    back = spark.read.parquet(f"{scratch_dir}/ids")
    found = back.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id")).first()
    assert tuple(found) == (101, 100 + n, n)
