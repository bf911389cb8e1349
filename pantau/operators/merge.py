"""Keyed merge of a change batch into a stored table.

The batch's last change per key (highest ``seq``) wins. A key already in the
table keeps its id and creation time and takes the new payload; a new key
gets a fresh id after the table's current maximum. The merge is a full outer
join of the table with one row per changed key, so only changed keys carry
new values and the table is never written over in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.operators.ids import assign_ids, max_id


def last_per_key(changes: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """One row per key with the payload of its highest ``seq``."""
    return (changes.groupBy(*key).agg(F.max_by(F.struct("seq", *payload), F.col("seq")).alias("_c"))
            .select(*key, *[F.col(f"_c.{c}").alias(c) for c in ["seq", *payload]]))


def keyed_merge(table: DataFrame, changes: DataFrame, key: list[str], payload: list[str], id_col: str,
                created_col: str | None, now, ids_from: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge ``changes`` (seq, key, payload) into ``table``.

    Returns the new table (same columns as ``table``) and the changed rows as
    stored (for follow-up checks such as alerts). If ``table`` is only the part
    that the changes touch, ``ids_from`` is the whole table, whose ids go on.
    """
    latest = last_per_key(changes, key, payload)
    cur = table.select(*key, F.col(id_col).alias("_old_id"),
                       *([F.col(created_col).alias("_old_created")] if created_col else []))
    joined = latest.join(cur, key, "left")
    inserts = assign_ids(joined.where(F.col("_old_id").isNull()), "seq", "_new_id", max_id(table if ids_from is None else ids_from, id_col))
    updates = joined.where(F.col("_old_id").isNotNull()).withColumn("_new_id", F.col("_old_id"))
    changed = updates.unionByName(inserts)
    ts = F.lit(now).cast("timestamp_ntz")
    cols = []
    for c in table.columns:
        if c == id_col:
            cols.append(F.col("_new_id").cast(table.schema[c].dataType).alias(c))
        elif created_col and c == created_col:
            cols.append(F.coalesce(F.col("_old_created"), ts).alias(c))
        elif c in key or c in payload:
            cols.append(F.col(c).cast(table.schema[c].dataType).alias(c))
        elif c == "updated_at":
            cols.append(ts.alias(c))
        else:
            cols.append(F.lit(None).cast(table.schema[c].dataType).alias(c))
    stored = changed.select(*cols)
    untouched = table.join(latest.select(*key), key, "left_anti").select(*table.columns)
    return untouched.unionByName(stored), stored
