"""Benchmark items that leaked into documents, found by greedy string tiling.

An item counts as leaked if tiles, runs of words that it shares with a
document, cover most of it. The longest shared run is marked first, then the
longest of what is left, so passages are found in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.texts import BASE, by_bytes, mix, powers, ragged_take, read_table, text_bytes, word_hashes

#: Words of the shortest tile, and of the seeds that find candidates.
LEAST_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.6
#: Bits of the filter that most documents' seeds stop at; a power of two.
FILTER_BITS = 1 << 25


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:]) if len(words) else None
    n = max(0, len(words) - size + 1)
    return (sums[size:size + n] - sums[:n]) * powers(n, np.uint64(pow(int(BASE), -1, 1 << 64)))[:n]


def greedy_tiles(doc: np.ndarray, item: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (start in ``doc``, start in ``item``, words), longest first; no word is in two of them.

    Both are arrays of word hashes. The length of the longest shared run is
    found by halving: if a run of n words is shared, so are shorter ones.
    """
    used = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    tiles: list[tuple[int, int, int]] = []

    def shared(size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the free runs of ``size`` words that both have, and their hashes, in ``doc`` and in ``item``."""
        found = []
        for words, taken in zip((doc, item), used):
            hashes, marked = window_hashes(words, size), np.concatenate([[0], np.cumsum(taken)])
            at = np.flatnonzero(marked[size:] == marked[:len(marked) - size]) if len(hashes) else np.zeros(0, np.int64)
            found.append((at, hashes[at]))
        (a, in_doc), (b, in_item) = found
        keep = np.isin(in_doc, in_item)
        return list(zip(a[keep].tolist(), in_doc[keep].tolist())), list(zip(b.tolist(), in_item.tolist()))

    most = min(len(doc), len(item))
    while most >= least and shared(least)[0]:
        low, high = least, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle)[0] else (low, middle - 1)
        in_doc, in_item = shared(low)
        places: dict[int, list[int]] = {}
        for b, value in in_item:
            places.setdefault(value, []).append(b)
        for a, value in in_doc:
            for b in places[value]:
                if not (used[0][a:a + low].any() or used[1][b:b + low].any()):
                    used[0][a:a + low] = used[1][b:b + low] = True
                    tiles.append((a, b, low))
                    break
        most = low
    return tiles


def seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts and where each text starts; hashes of the runs of LEAST_WORDS words within a text,
    and where they start."""
    words, starts = word_hashes(*text_bytes(texts))
    runs = mix(window_hashes(words, LEAST_WORDS))
    inside = np.ones(len(runs), bool)
    for back in range(1, LEAST_WORDS):
        late = starts[1:-1] - back
        inside[late[(late >= 0) & (late < len(runs))]] = False
    # Where several short texts follow each other, a run may span them all.
    text = np.searchsorted(starts, np.arange(len(runs)), side="right") - 1
    at = np.flatnonzero(inside & (np.arange(len(runs)) + LEAST_WORDS <= starts[text + 1]))
    return words, starts, runs[at], at


def item_words(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """Each item's key (``item``), its word hashes (``item_words``) and its seeds."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            words, starts, runs, at = seeds(batch.column(text))
            cut = np.searchsorted(at, starts).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.ListArray.from_arrays(starts.astype(np.int32), words.view(np.int64)),
                 pa.ListArray.from_arrays(cut, runs.view(np.int64))], names=["item", "item_words", "seeds"])

    rows = benchmark.select(F.col(key).alias("item"), F.lower(text).alias(text)).where("item is not null")
    kind = rows.schema["item"].dataType.simpleString()
    return rows.mapInArrow(read, f"item {kind}, item_words array<long>, seeds array<long>")


def seed_filter(items: DataFrame) -> np.ndarray:
    """A bit for each seed, at its hash modulo FILTER_BITS: a fixed size, however large the benchmark is."""
    place = F.expr(f"seed & {FILTER_BITS - 1}")
    filled = (items.select(F.explode("seeds").alias("seed")).groupBy(F.shiftright(place, 6).alias("word"))
              .agg(F.expr(f"bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return bits.view(np.uint8)


def seeded_runs(docs: DataFrame, bits: np.ndarray, key: str, text: str) -> DataFrame:
    """Of each document the words that lie in a seed which passes the filter (``doc_words``; a 0 ends each run),
    and these seeds. Documents without any are left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            words, starts, runs, at = seeds(batch.column(text))
            place = runs & np.uint64(FILTER_BITS - 1)
            hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            runs, at = runs[hit], at[hit]
            if not len(at):
                continue
            begin = np.concatenate([[True], (np.diff(at) > LEAST_WORDS) | (np.diff(np.searchsorted(starts, at, "right")) > 0)])
            first = at[begin]
            size = at[np.concatenate([np.flatnonzero(begin)[1:], [len(at)]]) - 1] + LEAST_WORDS - first
            own = np.append(words, np.uint64(0))[ragged_take(first, size + 1)]
            own[np.cumsum(size + 1) - 1] = 0
            row = np.searchsorted(starts, first, "right") - 1
            rows = np.unique(row)
            word_cut = np.concatenate([[0], np.cumsum(size + 1)])[np.append(np.searchsorted(row, rows), len(row))]
            seed_cut = np.append(np.searchsorted(at, starts[rows]), len(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows)),
                 pa.ListArray.from_arrays(word_cut.astype(np.int32), own.view(np.int64)),
                 pa.ListArray.from_arrays(seed_cut.astype(np.int32), runs.view(np.int64))], names=["doc", "doc_words", "seeds"])

    rows = docs.select(F.col(key).alias("doc"), F.lower(text).alias(text))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc {kind}, doc_words array<long>, seeds array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, key: str = "doc_id",
               item_key: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which tiles cover at least ``coverage``: the keys, ``coverage``,
    ``n_tiles`` and ``longest`` (words of the longest tile).

    Letter case, punctuation and white space don't matter. Items of fewer than
    LEAST_WORDS words are too short to tell a leak from chance, and never match.
    """
    items = item_words(benchmark, item_key, text).checkpoint()
    found = seeded_runs(docs, seed_filter(items), key, text).checkpoint()
    wanted = items.select("item", F.size("item_words").alias("n_words"), F.explode("seeds").alias("seed"))
    pairs = (found.select("doc", F.explode(F.array_distinct("seeds")).alias("seed")).join(wanted, "seed")
             .groupBy("doc", "item", "n_words").count()
             # A seed covers LEAST_WORDS words at most.
             .where(F.col("count") * LEAST_WORDS >= F.col("n_words") * coverage))
    both = (pairs.select("doc", "item").join(found.select("doc", "doc_words"), "doc")
            .join(items.select("item", "item_words"), "item"))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item in zip(batch.column("doc_words"), batch.column("item_words")):
                item = item.values.to_numpy(zero_copy_only=False).view(np.uint64)
                sizes = [t[2] for t in greedy_tiles(doc.values.to_numpy(zero_copy_only=False).view(np.uint64), item)]
                rows.append((sum(sizes) / len(item), len(sizes), max(sizes, default=0)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("item"), *(pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.int32(), pa.int32())))],
                names=["doc", "item", "coverage", "n_tiles", "longest"])

    kinds = [both.schema[c].dataType.simpleString() for c in ("doc", "item")]
    tiled = both.mapInArrow(tile, f"doc {kinds[0]}, item {kinds[1]}, coverage double, n_tiles int, longest int")
    return tiled.where(F.col("coverage") >= coverage).withColumnsRenamed({"doc": key, "item": item_key}).distinct()


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold most of a benchmark item, with the items."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
