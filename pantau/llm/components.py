"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.session import require_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``) the smallest node that can be reached: (``node``, ``component``).

    Each round ties every node's neighbours to the smallest among them: first
    the larger neighbours, then the smaller ones. A chain shrinks to a star in
    about as many rounds as its length has binary digits. Only minima are
    grouped, so a node with very many links needs no more memory than others.
    """
    require_checkpoint_dir(links.sparkSession)
    # In every link ``a`` is the larger node.
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, state = _settled(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        links, now = _settled(small)
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the shared folder, and a summary that changes if they do."""
    links = links.checkpoint()
    return links, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % (1 << 31))).first())
