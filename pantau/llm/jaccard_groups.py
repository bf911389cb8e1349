"""Groups of documents that share most of their word shingles, found without comparing all pairs.

Sets of about the same size are in a band. A band cuts the universe of shingles
into segments by hash. Two similar sets differ in few shingles, so most segments
of one hold the same subset as those of the other. Each segment's subset is a
key under which sets meet. In some segments the subset with one shingle left out is a
key too, so a single difference doesn't part two sets there. A band has more keys than
the differences can spoil. Each set can therefore do without its commonest
ones, those of shared passages. Sets that meet are compared exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantau.llm.components import components
from pantau.llm.texts import BASE, add_columns, by_bytes, mix, powers, ragged_take, read_table, text_bytes, word_hashes
from pantau.session import require_checkpoint_dir

#: Least similarity of linked documents, in percent, and words of a shingle.
SIMILAR, SHINGLE = 85, 4
#: Growth of the set sizes from band to band, and the number of bands: sizes up to about 2**40.
GROWTH, BANDS = 1.5, 70
#: Loose segments of a band at most.
LOOSE = 32
#: What a segment with one shingle at most costs, in rows: many sets have the same there.
SMALL_SEGMENT = 50
#: Rows of about 50 bytes that are sent to all tasks at most.
FEW = 1 << 19
#: Bytes that are no ASCII white space.
INK = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Width of the parity sketches that rule out pairs before they are compared, in 64-bit words.
SKETCH = 8


@cache
def bands(similar: int = SIMILAR) -> np.ndarray:
    """Per band: least size of its smaller sets, greatest size of its larger ones, segments, those with keys for
    subsets without one shingle, and keys that a set can do without.

    A linked pair belongs to the band of its smaller set. With ``d`` shingles in only one of two sets, at
    least (segments + loose segments - d) keys are equal. Whether a
    loose segment or a further plain one is used is decided by what they cost at the band's middle size.
    """
    found, least = [], 1
    for _ in range(BANDS):
        following = max(least + 1, int(least * GROWTH))
        most = (following - 1) * 100 // similar
        differ = (following - 1 + most) * (100 - similar) // (100 + similar)
        spare = 1 + differ // 10

        def cost(loose: int) -> float:
            segments = differ + 1 + spare - loose
            size = (least * most) ** 0.5 / segments
            return segments + loose * size + SMALL_SEGMENT * segments * exp(-size) * (1 + size)

        loose = min(range(min(spare, (differ + 1 + spare) // 2, LOOSE) + 1), key=cost)
        found.append((least, most, (differ + 1 + spare - loose) if differ else 0, loose, spare))
        least = following
    return np.array(found, np.int64)


def shingle_sets(texts: pa.Array, words: int = SHINGLE) -> list[np.ndarray]:
    """The distinct hashes of each text's word shingles in order, A-Z like a-z. A text with fewer words is one shingle."""
    hashes, first = word_hashes(*text_bytes(texts), INK)
    sizes = np.diff(first)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    at, length = ragged_take(first[:-1], counts), np.repeat(np.minimum(sizes, words), counts)
    hashes = np.concatenate([hashes, np.zeros(words, np.uint64)])
    values = length.astype(np.uint64)
    for i, power in enumerate(powers(words + 1)[1:]):
        values += np.where(i < length, hashes[at + i], np.uint64(0)) * power
    return [np.unique(some) for some in np.split(mix(values), np.cumsum(counts)[:-1])]


def band_keys(flat: np.ndarray, sizes: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of sets in one band each (-1: none), and the set that each key is of. A key's last bit is that of its band."""
    _, _, segments, loose, _ = bands()[band].T
    segments, loose = np.where(band < 0, 0, segments), np.where(band < 0, 0, loose)
    owner = np.repeat(np.arange(len(sizes)), np.where(segments > 0, sizes, 0))
    flat = flat[np.repeat(segments > 0, sizes)]
    base = np.cumsum(segments) - segments
    # A set's shingles are sorted, so those of a segment, which is a range of hashes, lie together.
    segment = (flat >> np.uint64(32)).astype(np.int64) * segments[owner] >> 32
    slot = base[owner] + segment
    values = mix(flat ^ BASE)
    counts = np.bincount(slot, minlength=int(segments.sum()))
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    ends = np.cumsum(counts)
    sums = sums[ends] - sums[ends - counts]
    set_of = np.repeat(np.arange(len(sizes)), segments)
    place = np.arange(len(set_of)) - base[set_of]
    salt = mix((band[set_of] << 40 | place).astype(np.uint64) * BASE)
    dropped = np.flatnonzero(segment < loose[owner])
    none = np.flatnonzero((place < loose[set_of]) & (counts == 0))
    keys = np.concatenate([mix(sums + salt), mix(sums[slot[dropped]] - values[dropped] + salt[slot[dropped]]), mix(salt[none] + np.uint64(1))])
    owners = np.concatenate([set_of, owner[dropped], set_of[none]])
    return keys & ~np.uint64(1) | (band[owners] & 1).astype(np.uint64), owners


def signatures(sets: list[np.ndarray]) -> list:
    """Size, digest, parity sketch and keys of each set, and how many keys of its even and of its odd band it can do without."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    known = bands()
    own = np.searchsorted(known[:, 0], sizes, "right") - 1
    # A set is also in the band below if that one has smaller sets similar to it.
    below = np.where((own > 0) & (sizes <= known[own - 1, 1]), own - 1, -1)
    parts = [band_keys(flat, sizes, band) for band in (own, below)]
    keys, owners = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(owners, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(owners, minlength=len(sets)))).astype(np.int32)
    bit = np.repeat(np.arange(len(sets)), sizes) * 64 * SKETCH + (mix(flat) % np.uint64(64 * SKETCH)).astype(np.int64)
    odd = (np.bincount(bit, minlength=len(sets) * 64 * SKETCH) & 1).astype(bool)
    sketch = np.packbits(odd, bitorder="little").view(np.int64)
    spare = [known[np.where(own % 2 == side, own, below), 4] for side in (0, 1)]
    listed = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
    return [sizes, [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            listed(sketch, np.arange(len(sets) + 1, dtype=np.int32) * SKETCH), listed(keys[order].view(np.int64), offsets), *spare]


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read again."""
    path = f"{require_checkpoint_dir(rows.sparkSession)}/jaccard-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def could_be_similar(a: str, b: str) -> Column:
    """Whether sizes and sketches leave it open that two sets are similar: sketches differ in no more bits than sets in shingles."""
    size = lambda name: F.col(f"{name}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    return ((F.least(size(a), size(b)) * 100 >= F.greatest(size(a), size(b)) * SIMILAR)
            & (differ * (100 + SIMILAR) <= (size(a) + size(b)) * (100 - SIMILAR)))


def similar_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are similar, by their whole texts; only those of these nodes are read again.

    Texts move instead of sets, since they are smaller.
    """
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "text_key"), "node"))
    # If few texts are asked for, the others needn't move to be passed over.
    asked = F.broadcast(asked) if asked.count() <= FEW else asked
    texts = docs.join(asked, "text_key").dropDuplicates(["node"]).select("node", "text")
    both = (pairs.join(texts.withColumnsRenamed({"node": "a", "text": "x"}), "a")
            .join(texts.withColumnsRenamed({"node": "b", "text": "y"}), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "x"):
            sets = zip(shingle_sets(batch.column("x")), shingle_sets(batch.column("y")))
            shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            yield batch.select(["a", "b"]).filter(pa.array([n * 100 >= (total - n) * SIMILAR for n, total in shared], pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def meeting_nodes(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """(``key``, ``node``) for the keys that several rows have, without the commonest ones that each row can do without.

    All rows rank keys alike. So of the keys that two similar sets have in common, neither leaves out the rarest.
    Rows that aren't ``nodes``, copies of others, drop out last, when few keys are left to move.
    Keys are by far the most rows here, so they move once: they are dealt out first, then counted and joined where they are.
    """
    keys = signed.where("node is not null").select("node", F.explode("keys").alias("key")).repartition("key")
    # The count needs the nodes too: Spark deals out rows once for two uses only if both read the same columns.
    shared = (keys.groupBy("key").agg(F.count("node").alias("count"), F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("key", "count"))
    odd = F.col("key").bitwiseAND(F.lit(1))
    rank = F.row_number().over(Window.partitionBy("node", odd).orderBy(F.desc("count"), "key"))
    ranked = keys.join(shared, "key").withColumn("_rank", rank).join(nodes.select("node", "spare_even", "spare_odd"), "node")
    return ranked.where(F.col("_rank") > F.when(odd == 1, F.col("spare_odd")).otherwise(F.col("spare_even"))).select("key", "node")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each row: the smallest key that can be reached over links of similar texts.

    Texts are linked if at least ``SIMILAR`` percent of the shingles that one of
    them has are in both. Equal sets are one node, however many texts have them.
    NULL, empty and blank texts have no shingles and are alone, each under its own key. Keys may be
    missing or repeated: every row gets a row, and a group without any key the component NULL.

    First each node is compared with one node that it meets, the likest by their
    sketches, which joins up dense groups. Then only nodes that are still apart are compared.
    """
    texts = docs.select(F.md5(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    read = docs.select(F.col(key).alias("_key"), F.monotonically_increasing_id().alias("node"),
                       F.md5(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("_text"))
    signed = stored(add_columns(
        read, "_text", "n_shingles long, digest binary, sketch array<long>, keys array<long>, spare_even long, spare_odd long",
        lambda t: signatures(shingle_sets(t)), ["_key", "node", "text_key"]))
    filled = signed.where("n_shingles > 0")
    firsts = filled.groupBy("digest").agg(F.min("node").alias("node"))
    nodes = stored(filled.drop("keys", "_key").join(firsts.select("node"), "node", "left_semi"))
    about = nodes.select("node", F.struct("n_shingles", "sketch").alias("about"))
    meetings = stored(meeting_nodes(filled, nodes))

    pivots = meetings.groupBy("key").agg(F.min("node").alias("b"))
    met = meetings.join(pivots, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    met = (met.join(about.withColumnsRenamed({"node": "a", "about": "x"}), "a").join(about.withColumnsRenamed({"node": "b", "about": "y"}), "b")
           .where(could_be_similar("x", "y")))
    apart = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    likest = met.groupBy("a").agg(F.min(F.struct(apart.alias("apart"), "b")).alias("best")).select("a", "best.b")
    groups = components(similar_pairs(stored(likest), nodes, texts)).withColumnRenamed("component", "group")

    placed = meetings.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    several = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = stored(placed.join(several.select("key"), "key").join(about, "node"))
    x, y = (left.withColumnsRenamed({"node": a, "group": f"group_{a}", "about": of}) for a, of in (("a", "x"), ("b", "y")))
    more = x.join(y, "key").where((F.col("group_a") > F.col("group_b")) & could_be_similar("x", "y")).select("a", "b").distinct()
    links = similar_pairs(stored(more), nodes, texts).unionByName(groups.select(F.col("node").alias("a"), F.col("group").alias("b")))
    final = components(links)

    rows = (signed.join(firsts.withColumnRenamed("node", "_node"), "digest", "left")
            .join(final.withColumnRenamed("node", "_node"), "_node", "left")
            .select(F.col("_key").alias(key), "n_shingles", F.coalesce("component", "_node").alias("_component")))
    least = rows.where("_component is not null").groupBy("_component").agg(F.min(key).alias("component_id"))
    return (rows.join(least, "_component", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") == 0, F.col(key)).otherwise(F.col("component_id")).alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents of every document, named by its smallest id."""
    return group_similar(read_table(spark, folder, "documents"))
