"""SimHash fingerprints of documents and a search for near ones, in Spark SQL expressions only.

The terms of a text are its pairs of neighbouring words. Each term votes with
its weight on every bit of a 128-bit fingerprint: for 1 where its hash has a
one, else for 0. Texts that share most terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two counters in a 64-bit number: bit i and bit i + 32 of a hash.
LANES = (1 << 32) | 1
#: Letters from which on a longer term weighs no more. Short words are common and say less.
FULL_WEIGHT = 24
#: Bits in which the fingerprints of near copies differ at most: texts that share four fifths of their runs of five
#: words were found up to 23 bits apart (half of them over 9), unrelated ones from 32 on.
NEAR = 23


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with ``high`` and ``low`` (long), the halves of each text's fingerprint.

    Equal texts have equal fingerprints; case and white space don't matter. NULL
    and empty texts have fingerprint 0. ``keys`` must tell the rows apart: rows
    that agree in them are read as one text. If the rows are already partitioned by some of
    the keys, they don't move again.
    """
    words = F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   "), " ")
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))
    terms = docs.select(*keys, F.explode(pairs).alias("_pair"))
    first, second = F.col("_pair").getField("a"), F.coalesce(F.col("_pair").getField("b"), F.lit(""))
    weight = F.least(F.octet_length(first) + F.octet_length(second), F.lit(FULL_WEIGHT)).cast("long")
    terms = terms.select(*keys, weight.alias("_weight"), F.xxhash64(first, second).alias("_h"))
    terms = terms.withColumn("_l", F.xxhash64("_h"))
    votes = [F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"{half}{i}")
             for half in ("_h", "_l") for i in range(32)]
    summed = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)

    def bits(half: str) -> Column:
        out = F.lit(0).cast("long")
        for i in range(32):
            count = F.col(f"{half}{i}")
            for place, own in ((i, count.bitwiseAND(F.lit((1 << 32) - 1))), (i + 32, F.shiftrightunsigned(count, 32))):
                mask = 1 << place if place < 63 else -(1 << 63)
                out = out.bitwiseOR(F.when(own * 2 > F.col("_all"), F.lit(mask)).otherwise(F.lit(0)).cast("long"))
        return out

    return summed.select(*keys, bits("_h").alias("high"), bits("_l").alias("low"))


def hex_of(high: str | Column, low: str | Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Number of bits in which two fingerprints, given as names of their halves, differ."""
    return sum((F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b)), F.lit(0))


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Estimated cosine of two texts' term weights, from 0 (unrelated) to 1 (equal fingerprints)."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / 128)))


def blocks_within(radius: int) -> list[tuple[str, int, int, int]]:
    """Blocks of a fingerprint (half, first bit, width), each with a number of bits: two fingerprints at most
    ``radius`` bits apart differ in no more than these in at least one of the blocks."""
    widths = [22, 21, 21] if radius < 18 else [16] * 4
    places = [(half, sum(widths[:i]), width) for half in ("high", "low") for i, width in enumerate(widths)]
    # If every block differed in one bit more than its number, that would be radius + 1 bits in all.
    spare = [(radius + 1 + i) // len(places) - 1 for i in range(len(places))]
    return [(*place, bits) for place, bits in zip(places, spare) if bits >= 0]


def at_blocks(prints: DataFrame, blocks: list[tuple[str, int, int, int]], flipped: bool) -> DataFrame:
    """``prints`` once for each block (``table``) under its bits (``block``); if ``flipped``, also under all
    values that differ from them in as many bits as the block may."""
    flips = {(width, bits): F.array(*[F.lit(sum(1 << b for b in some)) for n in range(bits + 1) for some in combinations(range(width), n)])
             for _, _, width, bits in blocks} if flipped else {}

    def values(half: str, start: int, width: int, bits: int) -> Column:
        own = F.shiftrightunsigned(half, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        return F.transform(flips[width, bits], lambda flip: own.bitwiseXOR(flip)) if flipped else F.array(own)

    tables = F.array(*[F.struct(F.lit(i).alias("table"), values(*block).alias("values")) for i, block in enumerate(blocks)])
    each = prints.withColumn("_t", F.explode(tables))
    return each.select(*prints.columns, F.col("_t.table").alias("table"), F.explode("_t.values").alias("block"))


def count_near(queries: DataFrame, prints: DataFrame, radius: int = NEAR) -> DataFrame:
    """For each fingerprint (``high``, ``low``) of ``queries`` the number of rows of ``prints`` at most ``radius`` bits
    away (``n_near``), itself included.

    No near fingerprint is missed: it agrees with the asked one in a block but
    for two bits at most, and all values that near are looked up. Only the asked
    ones are multiplied by that. Equal fingerprints are looked up once.
    """
    if not 0 <= radius <= 23:
        raise ValueError("radii from 0 to 23 bits are covered")
    blocks = blocks_within(radius)
    stored = at_blocks(prints.groupBy("high", "low").count(), blocks, False).withColumnsRenamed({"high": "_high", "low": "_low"})
    asked = at_blocks(queries.select("high", "low").distinct(), blocks, True)
    # Two fingerprints can meet in several blocks; the first of these counts.
    meet = [F.when(F.bit_count(F.shiftrightunsigned(F.col(half).bitwiseXOR(F.col(f"_{half}")), start)
                               .bitwiseAND(F.lit((1 << width) - 1))) <= bits, i)
            for i, (half, start, width, bits) in enumerate(blocks)]
    # The looked-up values compress so well that they pass for a small table, which they are not.
    found = asked.hint("merge").join(stored, ["table", "block"]).where(
        (distance(("high", "low"), ("_high", "_low")) <= radius) & (F.coalesce(*meet) == F.col("table")))
    return found.groupBy("high", "low").agg(F.sum("count").alias("n_near"))
