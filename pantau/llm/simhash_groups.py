"""Groups of near-duplicate documents: SimHash fingerprints compared around the anchors of a covering code.

Two fingerprints that differ in at most 4 of 64 bits differ in at most one bit
of some third. In each third, the words of a covering code are anchors: every
value has one within the covering radius, its home. A fingerprint is compared
at its home with all those that could have that home if one bit changed, so no
close pair is missed and far ones seldom meet.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.components import components
from pantau.llm.texts import add_columns, read_table

#: First bit and width of the thirds of a fingerprint.
THIRDS = [(0, 21), (21, 21), (42, 22)]
#: Hashes that are summed up at a time.
VOTES = 1 << 16


def simhash(text: bytes, shingle: int = 4) -> int:
    """The fingerprint of a text's word shingles: each bit is what more than half of their hashes have there.

    Words are split at ASCII white space and A-Z are lower-cased. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:max(0, len(words) - shingle)]]
    spans = zip(starts, ends[min(shingle, len(words)) - 1:])
    votes, n = np.zeros(64, np.int64), 0
    while hashes := [digest(joined[a:b - 1], 42) for a, b in itertools.islice(spans, VOTES)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``simhash`` (long) of each text; NULL texts count as empty."""
    def fingerprints(texts: pa.Array) -> list:
        found = [simhash(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())]
        return [np.array(found, np.uint64).view(np.int64)]

    return add_columns(docs, text, "simhash long", fingerprints, keep)


def home(value: Column) -> Column:
    """The anchor nearest to a value: a code word of the Hamming code in the 15 lowest bits, as is in the others.

    The code's radius is 1: the parities of the bit places name the one bit to flip, if any.
    """
    parity = [sum(1 << (place - 1) for place in range(1, 16) if place >> bit & 1) for bit in range(4)]
    wrong = sum((F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << bit) for bit, mask in enumerate(parity)), F.lit(0))
    return value.bitwiseXOR(F.element_at(F.array(*[F.lit(1 << place >> 1) for place in range(16)]), wrong.cast("int") + 1))


def at_anchors(prints: DataFrame, within: int) -> DataFrame:
    """``prints`` once for each third and anchor that is home to a value at most ``within`` (0 or 1) bits away."""
    def anchors(start: int, width: int) -> Column:
        value = F.shiftrightunsigned("simhash", start).bitwiseAND(F.lit((1 << width) - 1))
        flips = F.array(*[F.lit(f) for f in [0, *(1 << bit for bit in range(width))][:1 + within * width]])
        return F.transform(flips, lambda flip: home(value.bitwiseXOR(flip)))

    thirds = F.array(*[F.struct(F.lit(i).alias("third"), F.array_distinct(anchors(*third)).alias("anchors"))
                       for i, third in enumerate(THIRDS)])
    each = prints.withColumn("_t", F.explode(thirds))
    return each.select(*prints.columns, F.col("_t.third").alias("third"), F.explode("_t.anchors").alias("anchor"))


def group_near(prints: DataFrame, distance: int = 4, key: str = "doc_id") -> DataFrame:
    """``prints`` (key, ``simhash``) with ``component_id``: the smallest key reachable over links of fingerprints
    that differ in at most ``distance`` bits (4 at most).

    Equal fingerprints are one node, however many documents have them. In a
    first pass all fingerprints at an anchor are compared with one of them,
    which joins up dense groups; the second compares only what is still apart.
    """
    if not 0 <= distance <= 4:
        raise ValueError("distances from 0 to 4 bits are covered")
    prints = prints.select(key, "simhash").checkpoint()
    nodes = prints.groupBy("simhash").agg(F.min(key).alias("node")).checkpoint()
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    guests = at_anchors(nodes, 1)
    pivots = guests.groupBy("third", "anchor").agg(F.min(F.struct("node", "simhash")).alias("pivot"))
    links = (guests.join(pivots, ["third", "anchor"]).where(near("simhash", "pivot.simhash"))
             .select(F.col("node").alias("a"), F.col("pivot.node").alias("b")))
    first = components(links)
    nodes = nodes.join(first, "node", "left").select("simhash", "node", F.coalesce("component", "node").alias("group"))
    homes = at_anchors(nodes, 0).select("third", "anchor", F.col("simhash").alias("other"), F.col("group").alias("b"))
    more = (at_anchors(nodes, 1).withColumnRenamed("group", "a").join(homes, ["third", "anchor"])
            .where((F.col("a") > F.col("b")) & near("simhash", "other")).select("a", "b"))
    second = components(more).select(F.col("node").alias("group"), "component")
    groups = nodes.join(second, "group", "left").select("simhash", F.coalesce("component", "group").alias("component_id"))
    return prints.join(groups, "simhash").select(key, "simhash", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    prints = add_fingerprints(read_table(spark, folder, "documents"), keep=["doc_id"])
    return group_near(prints).select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
