"""New surrogate ids for inserted rows.

Ids continue from the table's current maximum in the order of a sequence
column. A single global window would pull every new row into one task, so
the rows are range-partitioned by the order column, each partition numbers
its own rows, and a per-partition offset (a running sum over the handful of
partition counts) makes the numbers global and consecutive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantau.session import require_checkpoint_dir

# A generated row number holds the partition above this bit and the place in the partition below it.
_PLACE_BITS = 33


def assign_ids(rows: DataFrame, order_col: str, id_col: str, start_after: DataFrame | int | None,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` by ``order_col`` from one above ``start_after``.

    ``start_after`` is an int, or a one-row DataFrame holding the current maximum
    id in its first column (NULL for an empty table). The ordered rows are
    written to the checkpoint folder first: range bounds come from sampling, so
    places and offsets must be read off one and the same partitioning.
    """
    spark = rows.sparkSession
    require_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = rows.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col).checkpoint(eager=True)
    number = F.monotonically_increasing_id()
    within = (ranged.withColumn("_number", number).withColumn("_part", F.shiftright("_number", _PLACE_BITS))
              .withColumn("_pos", F.col("_number") % (1 << _PLACE_BITS) + 1))
    sizes = within.groupBy("_part").agg(F.max("_pos").alias("_size"))
    # One row per partition: the number of rows in the partitions before it.
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_before"))
    # One row per partition of this job: bounded by the partition count.
    out = within.join(F.broadcast(offsets), "_part")
    if isinstance(start_after, DataFrame):
        current = start_after.select(F.max(F.col(start_after.columns[0]))).scalar()
        out = out.withColumn("_base", F.coalesce(current, F.lit(0)).cast("long"))
    else:
        out = out.withColumn("_base", F.lit(int(start_after or 0)).cast("long"))
    return (out.withColumn(id_col, (F.col("_base") + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos"))
                           .cast("long"))
            .drop("_number", "_part", "_pos", "_before", "_base"))


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One-row frame holding the largest ``id_col`` (NULL when empty)."""
    return df.agg(F.max(id_col).alias("max_id"))
