"""Passages that occur more than once in a corpus, found with suffix arrays, and documents without them.

A byte is removed if a run of ``length`` bytes covers it that also starts
somewhere else. Sorting all suffixes of a corpus at once is not possible, so
the runs are first brought together:

1. Every run of ``length`` bytes holds shorter ones; the one with the least hash is its anchor. Equal runs
   have equal anchors. Consecutive runs with one anchor form a stretch.
2. Anchors that occur once are done with. Stretches with equal content are repeats as a whole, and one of them stands
   for all.
3. What is left are stretches that share an anchor and differ elsewhere, some without an equal one. Their suffixes are sorted; runs that stand
   next to each other and agree in ``length`` bytes are repeats.
4. Very common anchors have too many different stretches to be sorted together. These are cut into parts, which
   are brought together by the longer content that all runs of a part hold; then steps 2 and 3 are made with the parts.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantau.llm.suffix_order import ordered_suffixes
from pantau.llm.texts import BASE, BYTE_VALUES, by_bytes, mix, powers, ragged_take, read_table, text_bytes
from pantau.session import require_checkpoint_dir

LENGTH = 200
#: Bytes of an anchor. The rest of a run decides how far anchors lie apart.
ANCHOR = 64
#: Different stretches of one anchor whose suffixes are sorted together. Those of anchors with more are cut into parts,
#: and the parts of which there are still more are compared run by run.
SORTED_STRETCHES = 1000
#: Bits of the filter that most anchors which occur once stop at; a power of two.
FILTER_BITS = 1 << 27
#: Bytes that are sorted at a time, about.
SORTED_BYTES = 1 << 16


class RunHashes:
    """Hashes of any runs of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=self.sums[1:]) if len(data) else None
        self.inverse = powers(len(data) + 1, np.uint64(pow(int(BASE), -1, 1 << 64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def run_anchors(hashes: RunHashes, size: int, length: int) -> np.ndarray:
    """For each run of ``length`` in ``size`` bytes, where its anchor begins."""
    at = np.arange(size - ANCHOR + 1)
    # The upper bits are the hash, the lower ones the place: the first of equal ones is the least.
    place = np.uint64((1 << 31) - 1)
    least = hashes.of(at, at + ANCHOR) & ~place | at.astype(np.uint64)
    width, done = length - ANCHOR + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & place).astype(np.int64)


def stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """All stretches of the texts: index of the text, first byte in it, bytes, hash of the anchor, hash of the content."""
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    runs = np.maximum(sizes - length + 1, 0)
    if not runs.sum():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = RunHashes(data)
    run = ragged_take(starts[:-1], runs)
    anchor = run_anchors(hashes, len(data), length)[run]
    text = np.repeat(np.arange(len(sizes)), runs)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
    last = np.append(first[1:], len(run)) - 1
    begin, end, anchor = run[first], run[last] + length, anchor[first]
    return text[first], begin - starts[text[first]], end - begin, hashes.of(anchor, anchor + ANCHOR), hashes.of(begin, end)


def find_stretches(docs: DataFrame, text: str, length: int, anchors: bytes | None = None) -> DataFrame:
    """The stretches of all documents; with ``anchors``, a filter, those whose anchor passes it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            found = stretches(batch.column(text), length)
            if anchors is not None:
                bit = found[3] % np.uint64(FILTER_BITS)
                byte = np.frombuffer(anchors, np.uint8)[bit >> np.uint64(3)]
                found = tuple(column[byte >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1] for column in found)
            row, begin, size, anchor, content = found
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), pa.array(begin.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["doc", "begin", "size", "anchor", "content"])

    return docs.mapInArrow(read, "doc long, begin int, size int, anchor long, content long")


def frequent_anchors(found: DataFrame) -> bytes:
    """A filter that every anchor passes which occurs more than once: a bit for each, FILTER_BITS in all.

    Its size is fixed. The more anchors there are, the more pass that occur once; they are told apart later.
    """
    bit = F.expr(f"anchor & {FILTER_BITS - 1}")
    often = found.groupBy("anchor").count().where("count > 1")
    # Spark numbers the buckets from 1 for positions above 0.
    parts = often.groupBy(F.bitmap_bucket_number(bit + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")).collect()
    out = bytearray(FILTER_BITS // 8)
    for part in parts:
        start = (part["bucket"] - 1) * len(part["bits"])
        out[start:start + len(part["bits"])] = part["bits"]
    return bytes(out)


def repeated_runs(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text the spans that repeated runs of ``length`` bytes cover, from the order of all suffixes."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    # A text's bytes are numbers from 2 on, its end is 1, and the end of all is 0.
    numbers = np.append(np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 2, 0)
    numbers[begins + sizes] = 1
    full = np.zeros(len(numbers), bool)  # where a run fits in its text
    full[ragged_take(begins, np.maximum(sizes - length + 1, 0))] = True
    order = ordered_suffixes(numbers, length)
    order = order[full[order]]
    a, b = order[:-1], order[1:]
    # Neighbours are compared by eight bytes at a time.
    words = np.lib.stride_tricks.sliding_window_view(np.append(numbers - 2, np.zeros(8, np.int64)).astype(np.uint8), 8)
    words = np.ascontiguousarray(words).view(np.uint64)[:, 0]
    for at in [*range(0, length - 8, 8), length - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    repeats = np.zeros(len(numbers), bool)
    repeats[a] = repeats[b] = True
    return [joined_spans(np.flatnonzero(repeats[b:b + n]), length) for b, n in zip(begins.tolist(), sizes.tolist())]


def joined_spans(starts: np.ndarray, length: int | np.ndarray) -> list[tuple[int, int]]:
    """Spans covered by runs that begin at ``starts`` (ascending); touching ones are joined."""
    if not len(starts):
        return []
    ends = np.maximum.accumulate(starts + length)
    cut = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[np.append(0, cut + 1)].tolist(), ends[np.append(cut, len(ends) - 1)].tolist()))


def sort_stretches(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans in ``pieces`` (anchor, doc, begin, piece), which hold all stretches of their anchors."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held, last = 0, None

        def spans() -> pa.RecordBatch:
            found = [(doc, begin + a, begin + b) for (doc, begin, _), own in
                     zip(rows, repeated_runs([r[2] for r in rows], length)) for a, b in own]
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                              names=["doc", "start", "end"])

        for batch in batches:
            for anchor, doc, begin, piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "begin", "piece"))):
                if anchor != last and held >= SORTED_BYTES:
                    yield spans()
                    rows, held = [], 0
                rows.append((doc, begin, piece))
                held, last = held + len(piece), anchor
        if rows:
            yield spans()

    partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pieces.repartition(partitions, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(read, "doc long, start int, end int"))


def split_stretches(pieces: DataFrame, length: int) -> DataFrame:
    """The stretches in ``pieces`` cut into parts of a few runs, with the ``begin`` of their stretch as ``origin``.

    Equal runs begin equally far before their anchor. So the runs are parted by that distance, and the new
    anchor of a part is the content that all runs at its distances hold: all but a few of their bytes.
    """
    # About as many parts in a stretch as runs in a part.
    most = math.isqrt(length - ANCHOR) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "piece"):
            own = batch.column("piece").to_pylist()
            sizes = np.array([len(piece) for piece in own])
            starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(own), np.uint8)
            hashes, runs = RunHashes(data), sizes - length + 1
            run, row = ragged_take(starts, runs), np.repeat(np.arange(len(sizes)), runs)
            anchor = run_anchors(hashes, len(data), length)[starts]
            part = (anchor[row] - run) // most
            first = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(row) != 0)]))
            begin, end, row = run[first], run[np.append(first[1:], len(run)) - 1] + length, row[first]
            shared = anchor[row] - part[first] * most
            origin = batch.column("begin").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), pa.array(origin), pa.array((origin + begin - starts[row]).astype(np.int32)),
                 pa.array((end - begin).astype(np.int32)), pa.array(hashes.of(shared, shared + length - most + 1).view(np.int64)),
                 pa.array(hashes.of(begin, end).view(np.int64))],
                names=["doc", "origin", "begin", "size", "anchor", "content"])

    return pieces.mapInArrow(read, "doc long, origin int, begin int, size int, anchor long, content long")


def compare_runs(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans in ``pieces`` by counting the hashes of all their runs: for anchors with very many parts of stretches."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, begin, piece in zip(*(batch.column(c).to_pylist() for c in ("doc", "begin", "piece"))):
                at = np.arange(len(piece) - length + 1)
                hashes = RunHashes(np.frombuffer(piece, np.uint8)).of(at, at + length)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc)), pa.array((begin + at).astype(np.int32)),
                                                  pa.array(hashes.view(np.int64))], names=["doc", "start", "run"])

    runs = pieces.mapInArrow(read, "doc long, start int, run long")
    count = F.count(F.lit(1)).over(Window.partitionBy("run"))
    return runs.withColumn("count", count).where("count > 1").select("doc", "start", (F.col("start") + length).alias("end"))


def cut_pieces(docs: DataFrame, wanted: DataFrame, text: str) -> DataFrame:
    """The bytes (``piece``) of the stretches ``wanted``, from the documents' texts."""
    places = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "many", "begin", "size")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            rows = [(p["anchor"], p["many"], doc, p["begin"], own[p["begin"]:p["begin"] + p["size"]])
                    for doc, own, places in zip(batch.column("doc").to_pylist(), batch.column(text).cast(pa.binary()).to_pylist(),
                                                batch.column("places").to_pylist()) for p in places]
            types = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["anchor", "many", "doc", "begin", "piece"])

    return docs.join(places, "doc").mapInArrow(read, "anchor long, many boolean, doc long, begin int, piece binary")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder, compressed well, and read again."""
    path = f"{require_checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.parquet(path)


def match_stretches(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of the stretches that have an equal one, and the different stretches of anchors where some have none.

    Of equal stretches the second table holds one; ``many`` tells whether its anchor has too many to be sorted.
    """
    place = [c for c in found.columns if c not in ("anchor", "content")]
    kinds = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).alias("one"))
    # Where every stretch has an equal one, all of them are repeats already.
    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    whole = (found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select("doc", F.col("begin").alias("start"), (F.col("begin") + F.col("size")).alias("end")))
    mixed = (kinds.join(anchors, "anchor")
             .select("anchor", (F.col("kinds") > SORTED_STRETCHES).alias("many"), "one.*"))
    return whole, mixed


def repeated_spans(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Spans (``doc``, ``start``, ``end``; bytes) of ``docs`` (``doc``, text) that repeated runs cover; they may overlap."""
    often = frequent_anchors(find_stretches(docs.select("doc", text), text, length))
    whole, mixed = match_stretches(stored(find_stretches(docs, text, length, often), "stretches"))
    pieces = stored(cut_pieces(docs, mixed, text), "pieces")
    large = pieces.where("many").select("doc", "begin", "piece")
    equal_parts, mixed = match_stretches(stored(split_stretches(large, length), "parts"))
    parts = stored(large.withColumnRenamed("begin", "origin").join(mixed, ["doc", "origin"])
                   .select("anchor", "many", "doc", "begin", F.expr("substring(piece, begin - origin + 1, size)").alias("piece")),
                   "part-pieces")
    return (whole.unionByName(equal_parts)
            .unionByName(sort_stretches(pieces.unionByName(parts).where("not many"), length))
            .unionByName(compare_runs(parts.where("many"), length)))


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its key, ``n_bytes``, the ``removed`` spans (bytes, ascending) and the bytes ``kept``.

    ``kept`` may begin or end within a character. A NULL text is an empty one.
    Texts are told apart by key and content, so rows that repeat a key are fine,
    and rows that repeat a text are repeats of each other.
    """
    if length <= ANCHOR:
        raise ValueError(f"runs must be longer than {ANCHOR} bytes")
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias(text)).withColumn("doc", F.xxhash64(key, text))
    spans = repeated_spans(rows.select("doc", text), text, length)
    merged = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            removed, kept, sizes = [], [], []
            for own, spans in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column("spans")):
                gone: list[tuple[int, int]] = []
                if spans.is_valid:
                    start, end = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                    gone = joined_spans(start, end - start)
                edges = [0, *(x for span in gone for x in span), len(own)]
                kept.append(b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in gone])
                sizes.append(len(own))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(sizes, pa.int64()), pa.array(removed, span),
                                              pa.array(kept, pa.binary())], names=[key, "n_bytes", "removed", "kept"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.join(merged, "doc", "left").drop("doc").mapInArrow(
        cut, f"`{key}` {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document, with a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
