"""Ordered computations per key that stay balanced when one key is huge.

A window partitioned by a key puts all of that key's rows into one task. Here
the rows are range-partitioned on (key, order) instead, so a key with a large
share of the rows spans several partitions. Each partition works on its own
slice and emits a small summary per key; the summaries, at most one per
partition and key, are then combined in partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranged(df: DataFrame, key: list[str], order: list[Column | str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *[F.col(k) for k in key], *order).withColumn("_part", F.spark_partition_id())


def number_within_key(df: DataFrame, key: list[str], order: list[str], out: str, id_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: the row's position (from 1) among the rows of its key, ascending by ``order``
    (NULLs first).

    ``order`` must make rows of a key unique and ``id_col`` must identify a row.
    Only the key, order and id columns are range-partitioned; that slim table
    is checkpointed so that the row numbers and the per-partition offsets are
    computed from one and the same partitioning (range bounds come from
    sampling and would differ between recomputations). Positions are joined
    back to the rows by ``id_col``.
    """
    order_cols = [F.col(o).asc_nulls_first() for o in order]
    slim = df.select(*dict.fromkeys([*key, *order, id_col]))
    ranged = _ranged(slim, key, order_cols, partitions).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *key).orderBy(*order_cols)))
    sizes = local.groupBy("_part", *key).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *key, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    positions = (local.join(offsets, ["_part", *key])
                 .select(id_col, (F.col("_offset") + F.col("_local")).cast("long").alias(out)))
    return df.join(positions, id_col)


def runs_within_key(df: DataFrame, key: str, order: str, flag: str, partitions: int | None = None) -> DataFrame:
    """Per key: rows, longest run of consecutive rows with ``flag`` true, the run open at the last row,
    and the last ``order`` value.

    Each partition slice of a key is summarised as (rows, all flagged, leading
    run, trailing run, longest inner run); the slices are then folded in
    partition order, which is exactly how the runs continue across slices.
    """
    ranged = _ranged(df, [key], [F.col(order)], partitions)
    w = Window.partitionBy("_part", key).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f = F.col(flag)
    local = (ranged.withColumn("_i", F.row_number().over(w))
             .withColumn("_last_break", F.max(F.when(~f, F.col("_i")).otherwise(F.lit(0))).over(running))
             .withColumn("_run", F.when(f, F.col("_i") - F.col("_last_break")).otherwise(F.lit(0))))
    slices = local.groupBy("_part", key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~f, F.col("_i"))).alias("first_break"),
        F.max(F.when(~f, F.col("_i"))).alias("last_break"),
        F.max("_run").alias("inner"),
        F.max(order).alias("last"))
    slices = slices.select(
        "_part", key, "n", "inner", "last",
        F.coalesce(F.col("first_break") - 1, F.col("n")).alias("lead"),
        F.coalesce(F.col("n") - F.col("last_break"), F.col("n")).alias("trail"),
        F.col("first_break").isNull().alias("all"))
    per_key = slices.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_part", "n", "inner", "lead", "trail", "all"))).alias("s"),
        F.sum("n").alias("rows"), F.max("last").alias("last"))
    start = F.struct(F.lit(0).cast("long").alias("longest"), F.lit(0).cast("long").alias("open"))

    def step(acc, s):
        joined = acc["open"] + s["lead"]
        longest = F.greatest(acc["longest"], s["inner"].cast("long"), joined.cast("long"))
        opened = F.when(s["all"], acc["open"] + s["n"]).otherwise(s["trail"]).cast("long")
        return F.struct(longest.alias("longest"), opened.alias("open"))

    folded = F.aggregate("s", start, step)
    return per_key.select(key, F.col("rows").cast("long").alias("rows"),
                          folded["longest"].alias("longest_run"), folded["open"].alias("open_run"), "last")
