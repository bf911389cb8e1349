"""Pairing every row of one side with every row of another.

Some outputs are defined as such a product, e.g. the principal's visibility
of every student. Joining on a constant key would send both sides to one task.
Instead the tasks form a grid: each row of the left side belongs to one line of
the grid and is copied to its columns, each row of the right side belongs to
one column and is copied to its lines. Every pair then meets in exactly one cell, and
neither side is copied more often than the grid is wide, however large it is.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid_width(df: DataFrame) -> int:
    """Lines and columns of the grid: together about four cells per shuffle partition, so that the work spreads evenly."""
    return max(1, isqrt(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))))


def spread_product(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   on: list[str] | None = None) -> DataFrame:
    """Every (left row, right row) pair that agrees in the columns ``on`` (all pairs without any).

    The keys only spread the rows; they should have many values.
    """
    width = grid_width(left)
    own = lambda key: F.pmod(F.xxhash64(F.col(key)), F.lit(width)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    lines = left.withColumn("_line", own(left_key)).withColumn("_column", each)
    columns = right.withColumn("_column", own(right_key)).withColumn("_line", each)
    cell = ["_line", "_column", *(on or [])]
    # The sides are small and their pairs many: a fixed number of partitions keeps Spark from merging them by the size of the sides.
    lines, columns = (side.repartition(width * width, *cell) for side in (lines, columns))
    return lines.join(columns, cell).drop("_line", "_column")
