"""Edits of stored rows that apply in order, as per-key aggregates instead of a replay.

Accepted edits are rows with ``change_id`` (their order), the id of the edited
row, and for each column a struct ``set_<column>`` with the value that the edit
gives it, or NULL if the edit leaves the column alone. So a column can be set to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sets(column: str, value: Column, when: Column | None = None) -> Column:
    """``set_<column>``: the edit gives the column this value (where ``when`` holds)."""
    given = F.struct(value.alias("value"))
    return (given if when is None else F.when(when, given)).alias(f"set_{column}")


def accept_claims(edits: DataFrame, value: Column, claimant: str, holders: DataFrame) -> DataFrame:
    """``edits`` with ``taken``: whether the unique ``value`` that an edit claims belongs to another row.

    ``holders`` (``value``, ``claimant``) are the stored rows. A value stays with
    its holder for the whole batch; a free one goes to the first claimant. So
    each value has one owner, and no claim depends on how others turned out. Edits whose ``value`` is NULL claim nothing.
    """
    edits = edits.withColumn("_value", value)
    held = holders.where("value is not null").groupBy("value").agg(F.min("claimant").alias("_low"), F.max("claimant").alias("_high"))
    first = edits.where("_value is not null").groupBy("_value").agg(F.min_by(claimant, "change_id").alias("_first"))
    owners = first.join(held.withColumnRenamed("value", "_value"), "_value", "left").select(
        "_value", F.when(F.col("_low").isNull(), F.col("_first")).when(F.col("_low") == F.col("_high"), F.col("_low")).alias("_owner"))
    taken = F.col("_value").isNotNull() & ~F.col("_owner").eqNullSafe(F.col(claimant))
    return edits.join(owners, "_value", "left").withColumn("taken", taken).drop("_value", "_owner")


def apply_edits(table: DataFrame, edits: DataFrame, key: str, columns: list[str], now) -> DataFrame:
    """``table`` after all accepted edits: each column has the value that the last edit to set it gave."""
    last = [F.max_by(f"set_{c}", F.when(F.col(f"set_{c}").isNotNull(), F.col("change_id"))).alias(f"set_{c}") for c in columns]
    joined = table.join(edits.groupBy(key).agg(*last, F.lit(True).alias("_edited")), key, "left")

    def after(c: str) -> Column:
        if c in columns:
            return F.when(F.col(f"set_{c}").isNotNull(), F.col(f"set_{c}.value")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c == "updated_at":
            return F.when(F.col("_edited"), F.lit(now).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    return joined.select(*map(after, table.columns))


def altered_values(table: DataFrame, edits: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each value that an accepted edit alters: change_id, row_id, column_name, and the old and new value as text."""
    before = Window.partitionBy(key).orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    stored = table.select(key, *[F.struct(F.col(c).alias("value")).alias(f"stored_{c}") for c in columns])
    edits = edits.select("change_id", key, *[f"set_{c}" for c in columns],
                         *[F.last(f"set_{c}", ignorenulls=True).over(before).alias(f"old_{c}") for c in columns])
    text = lambda c: F.col(c).cast("string")
    each = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.when(F.col(f"old_{c}").isNull(), text(f"stored_{c}.value")).otherwise(text(f"old_{c}.value")).alias("old_value"),
        text(f"set_{c}.value").alias("new_value"), F.col(f"set_{c}").isNotNull().alias("given")) for c in columns])
    rows = edits.join(stored, key).select("change_id", F.col(key).alias("row_id"), F.explode(each).alias("v")).select("change_id", "row_id", "v.*")
    return rows.where(F.col("given") & ~F.col("old_value").eqNullSafe(F.col("new_value"))).drop("given")
