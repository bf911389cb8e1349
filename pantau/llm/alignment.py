"""Which tokens of two tokenizers cover the same text, and how often two tokens meet in a corpus.

The tokens of a byte-level BPE (A) and of a sentence-piece model (B) are cut into
groups where tokens of both end at the same byte. Both read the text with a space before it.

Most texts are aligned whole, each distinct word of a batch once. Texts over
``LONG`` bytes are cut into byte ranges that go to several tasks. A range knows
its closed groups, and the open tokens before its first and after its last common end.
Neighbouring ranges are joined two by two, which closes the group between them;
since joining is associative, n ranges need about log n steps.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantau.llm.encoders import PLAIN, byte_of_letter, cut_at_spaces, tokenizer_path
from pantau.llm.texts import add_columns, ragged_take, read_table, text_bytes
from pantau.session import require_checkpoint_dir

#: Texts with more bytes are cut into ranges of this size.
LONG = 1 << 16
#: Text that is aligned at a time, which takes up to 100 times its size in memory, and bytes that a tokenizer is given at a time.
ALIGN_BYTES, STRING_BYTES = 2 << 20, 1 << 11
#: Token pairs that are sent to all tasks at most: the commonest. The others are joined.
COMMON_PAIRS = 1 << 20
#: How byte-level tokenizers of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<struct<a: int, b: int, times: int>>")
LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))
GROUP = "struct<a: array<int>, b: array<int>>"
FRAGMENT = f"_row long, part long, whole boolean, closed boolean, head {GROUP}, groups array<{GROUP}>, tail {GROUP}"


class Tokenizers:
    """Both tokenizers as functions from texts that start with a space to ids, and the bytes of their tokens by id."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        said, letters = json.loads(byte_level), byte_of_letter()
        special = {t["content"] for t in said.get("added_tokens", []) if t["special"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in said["model"]["vocab"].items() if token not in special}
        encode = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = SentencePieceProcessor(model_proto=piece_model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a[i] = token
        b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = (a, b)
        self.sizes = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens)
        self.encode: tuple[Callable[[list[str]], list[list[int]]], ...] = (
            lambda texts: [encode(t) for t in texts], lambda texts: model.encode([t[1:] for t in texts], num_threads=1))

    def rebuilt(self, texts: list[str]) -> tuple[list[list[list[int]]], np.ndarray]:
        """The ids of the texts from each tokenizer, and whether the tokens of both have the bytes of the text."""
        ids, same = [encode(texts) for encode in self.encode], np.ones(len(texts), bool)
        for found, tokens in zip(ids, self.tokens):
            same &= [b"".join(map(tokens.__getitem__, some)) == text.encode() for some, text in zip(found, texts)]
        return ids, same


@lru_cache(maxsize=1)
def tokenizers(byte_level: bytes, piece_model: bytes) -> Tokenizers:
    """The tokenizers of two vocabulary files' contents; Python workers keep them from task to task."""
    return Tokenizers(byte_level, piece_model)


def flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64)


def common_ends(ends: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For the token ends of each tokenizer, whether a token of the other one ends there too."""
    return [np.isin(own, other, assume_unique=True) for own, other in (ends, ends[::-1])]


def as_strings(pieces: pa.Array) -> tuple[list[str], np.ndarray]:
    """The pieces joined to longer strings where no token can cross, and the first piece of each string."""
    data, starts = text_bytes(pieces)
    if not len(data):
        return pieces.to_pylist(), np.arange(len(pieces))
    inner = np.clip(starts[:-1], 1, max(len(data) - 2, 1))
    joined = PLAIN[data[inner - 1]] & PLAIN[data[np.minimum(inner + 1, len(data) - 1)]] & (np.diff(starts) > 1)
    joined[1:] &= (np.diff(starts)[:-1] > 0) & (np.diff(starts[:-1] // STRING_BYTES) == 0)
    joined[0] = False
    first = np.flatnonzero(~joined)
    offsets = np.append(starts[first], len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data.tobytes())).to_pylist(), first


class AlignedPieces:
    """Groups and links of distinct pieces of text, and sums of them over texts."""

    def __init__(self, both: Tokenizers, pieces: pa.Array):
        strings, first = as_strings(pieces)
        ids, same = both.rebuilt(strings)
        self.broken = np.zeros(len(pieces), bool)
        if not same.all():
            # Only some pieces of these strings can't be rebuilt; they are left out.
            own = np.repeat(~same, np.diff(np.append(first, len(pieces))))
            self.broken[own] = ~both.rebuilt(pieces.filter(pa.array(own)).to_pylist())[1]
            pieces = pc.if_else(pa.array(self.broken), "", pieces)
            ids, _ = both.rebuilt(as_strings(pieces)[0])
        a, b = map(flat, ids)
        del ids  # Python's numbers take far more room than the arrays.
        ends = tuple(np.cumsum(sizes[some]) for sizes, some in zip(both.sizes, (a, b)))
        closes = common_ends(ends)
        limits = text_bytes(pieces)[1][1:]
        # Tokens of each tokenizer by group, groups by piece, links by group.
        lasts = [np.flatnonzero(c) + 1 for c in closes]
        sizes = [np.diff(last, prepend=0) for last in lasts]
        piece_of_group = np.searchsorted(limits, ends[0][closes[0]])
        count = lambda weights: np.bincount(piece_of_group, weights, len(pieces)).astype(np.int64)
        self.counts = [count(sizes[0]), count(sizes[1]), count(np.ones(len(sizes[0]))), count(sizes[0] * sizes[1])]
        self.text = self._written((a, b), lasts)
        group_of_a = np.repeat(np.arange(len(sizes[0])), sizes[0])
        others = sizes[1][group_of_a]
        codes = np.repeat(a, others) << 32 | b[ragged_take((lasts[1] - sizes[1])[group_of_a], others)]
        self.links, self.link = np.unique(codes, return_inverse=True)

    def _written(self, ids: tuple[np.ndarray, np.ndarray], lasts: list[np.ndarray]) -> pa.Array:
        """Each piece's groups as ``a1,a2|b1;a3|b2,b3``."""
        parts = []
        for some, last in zip(ids, lasts):
            listed = pa.ListArray.from_arrays(np.append(0, last).astype(np.int32), pa.array(some).cast(pa.string()))
            parts.append(pc.binary_join(listed, ","))
        groups = pc.binary_join_element_wise(*parts, "|")
        offsets = np.append(0, np.cumsum(self.counts[2])).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";")

    def of_texts(self, index: np.ndarray, first: np.ndarray) -> list:
        """The aligned columns of texts; ``index`` has the piece at each place, ``first`` where each text starts."""
        n, sizes = len(first) - 1, np.diff(first)
        text = np.repeat(np.arange(n), sizes)
        broken = np.zeros(n, bool)
        broken[text[self.broken[index]]] = True
        total = lambda of_piece: np.where(broken, 0, np.diff(np.append(0, np.cumsum(of_piece[index]))[first]))
        groups = pc.binary_join(pa.ListArray.from_arrays(first.astype(np.int32), self.text.take(pa.array(index))), ";")
        links = self.counts[3]
        place = np.flatnonzero(~broken[text])
        some, text = index[place], text[place]
        linked = self.link[ragged_take((np.cumsum(links) - links)[some], links[some])]
        keys, times = np.unique(np.repeat(text, links[some]) * max(len(self.links), 1) + linked, return_counts=True)
        codes, owner = self.links[keys % max(len(self.links), 1)], keys // max(len(self.links), 1)
        return [*map(total, self.counts), pc.if_else(pa.array(broken), "", groups),
                listed_links(np.searchsorted(owner, np.arange(n + 1)), codes, times)]


def listed_links(offsets: np.ndarray, codes: np.ndarray, times: np.ndarray) -> pa.Array:
    fields = [pa.array(v.astype(np.int32)) for v in (codes >> 32, codes & 0xFFFFFFFF, times)]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(fields, ["a", "b", "times"]), type=LINKS)


def align_short(both: Callable[[], Tokenizers]) -> Callable[[pa.Array], list]:
    """A function that aligns an array of texts."""
    def make(texts: pa.Array) -> list:
        texts = pc.fill_null(texts.cast(pa.string()), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        cut, first = cut_at_spaces(spaced)
        coded = cut.dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        return AlignedPieces(both(), coded.dictionary).of_texts(index, first)
    return make


# ---------------------------------------------------------------- long texts

def byte_ranges(text: str, size: int) -> list[tuple[int, str, int, int]]:
    """Cut a text, given with the space before it, into ranges of about ``size`` bytes: number, text around, start and end in it.

    The text around a range reaches to the next places where no token can
    cross. There is at most one border between two such places.
    """
    pieces, _ = cut_at_spaces(pa.array([text]))
    data, cuts = text_bytes(pieces)
    borders = np.arange(size, len(data), size)
    within = np.searchsorted(cuts, borders, "right")
    borders = [0, *borders[np.unique(within, return_index=True)[1]].tolist(), len(data)]
    out = []
    for part, (low, high) in enumerate(zip(borders, borders[1:])):
        start, end = int(cuts[np.searchsorted(cuts, low, "right") - 1]), int(cuts[np.searchsorted(cuts, high)])
        out.append((part, data[start:end].tobytes().decode(), low - start, high - start))
    return out


def fragment(both: Tokenizers, text: str, low: int, high: int) -> tuple:
    """The tokens that end after ``low`` and up to ``high``: whether they could be rebuilt, whether
    there is a common end, and the tokens up to the first one, the groups between, and the tokens after the last."""
    ids, same = both.rebuilt([text])
    nothing = {"a": [], "b": []}
    if not same[0]:
        return False, False, nothing, [], nothing
    found, ends = [], []
    for (some,), sizes in zip(ids, both.sizes):
        some = np.array(some, np.int64)
        end = np.cumsum(sizes[some])
        inside = (end > low) & (end <= high)
        found.append(some[inside])
        ends.append(end[inside])
    cuts = [np.flatnonzero(c) + 1 for c in common_ends(tuple(ends))]
    groups = [{"a": a.tolist(), "b": b.tolist()} for a, b in zip(*(np.split(some, cut) for some, cut in zip(found, cuts)))]
    return (True, False, groups[0], [], nothing) if len(groups) == 1 else (True, True, groups[0], groups[1:-1], groups[-1])


def joined(x: Column, y: Column) -> list[Column]:
    """Two neighbouring fragments as one; ``y`` may be NULL."""
    def both(p: Column, q: Column) -> Column:
        return F.struct(F.concat(p["a"], q["a"]).alias("a"), F.concat(p["b"], q["b"]).alias("b"))

    between = F.array(both(x["tail"], y["head"]))
    none = F.array().cast(f"array<{GROUP}>")
    merged = {
        "whole": x["whole"] & y["whole"], "closed": x["closed"] | y["closed"],
        "head": F.when(x["closed"], x["head"]).otherwise(both(x["head"], y["head"])),
        "groups": F.concat(x["groups"], F.when(x["closed"] & y["closed"], between).otherwise(none), y["groups"]),
        "tail": F.when(y["closed"], y["tail"]).when(x["closed"], both(x["tail"], y["head"])).otherwise(x["tail"]),
    }
    return [F.when(y.isNull(), x[name]).otherwise(column).alias(name) for name, column in merged.items()]


def align_long(docs: DataFrame, both: Callable[[], Tokenizers], text: str) -> DataFrame:
    """``_row`` and the aligned columns of texts that are cut into ranges and put together again, two by two."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(row, *r) for r in byte_ranges(" " + own.as_py(), LONG)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["_row", "part", "text", "low", "high"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                values = (r["_row"], r["part"], *fragment(both(), r["text"], r["low"], r["high"]))
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema.types)], schema.names)

    group = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])
    schema = pa.schema([("_row", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("closed", pa.bool_()), ("head", group),
                        ("groups", pa.list_(group)), ("tail", group)])
    ranges = docs.select("_row", text).mapInArrow(cut, "_row long, part long, text string, low long, high long")
    parts = ranges.repartition("_row", "part").mapInArrow(encode, FRAGMENT)
    parts = stored(parts)
    last = parts.agg(F.max("part")).first()[0] or 0
    own = F.struct("part", "whole", "closed", "head", "groups", "tail")
    while last:
        pairs = parts.groupBy("_row", F.shiftright("part", 1).alias("half")).agg(
            F.max(F.when(F.col("part") % 2 == 0, own)).alias("x"), F.max(F.when(F.col("part") % 2 == 1, own)).alias("y"))
        parts = pairs.select("_row", F.col("half").alias("part"), *joined(F.col("x"), F.col("y")))
        last >>= 1
    # The group before the first common end starts at the text's start, and the last token ends a group.
    groups = F.when(F.col("whole") & F.col("closed"), F.concat(F.array("head"), "groups")).otherwise(F.array().cast(f"array<{GROUP}>"))
    shown = F.transform(groups, lambda g: F.concat(F.array_join(g["a"], ","), F.lit("|"), F.array_join(g["b"], ",")))
    total = lambda size: F.aggregate(groups, F.lit(0).cast("long"), lambda n, g: n + size(g))
    pair = lambda a: lambda b: F.struct(a.alias("a"), b.alias("b"))
    counted = parts.select("_row", F.explode(groups).alias("g")).select("_row", F.explode(F.flatten(F.transform(
        "g.a", lambda a: F.transform("g.b", pair(a))))).alias("p")).groupBy("_row", "p.a", "p.b").agg(F.count(F.lit(1)).cast("int").alias("times"))
    links = counted.groupBy("_row").agg(F.collect_list(F.struct("a", "b", "times")).alias("links"))
    return parts.join(links, "_row", "left").select(
        "_row", total(lambda g: F.size(g["a"])).alias("n_a"), total(lambda g: F.size(g["b"])).alias("n_b"),
        F.size(groups).cast("long").alias("n_groups"), total(lambda g: F.size(g["a"]).cast("long") * F.size(g["b"])).alias("n_links"),
        F.array_join(shown, ";").alias("groups"), F.coalesce("links", F.array().cast("array<struct<a: int, b: int, times: int>>")).alias("links"))


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read again."""
    path = f"{require_checkpoint_dir(rows.sparkSession)}/alignment-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def align(docs: DataFrame, byte_level: str, piece_model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the aligned tokens of each text.

    ``byte_level`` is the file of a byte-level BPE (.json), ``piece_model`` that
    of a sentence-piece model with byte fallback. Strings of special tokens are
    ordinary text. ``groups`` lists the ids, ``a1,a2|b1;a3|b2,b3``; ``links`` has each pair
    of ids that share a group, with how often; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count
    tokens, groups and pairs of tokens. NULL and empty texts, and those that the
    tokens of one tokenizer don't spell exactly, have none. Columns of ``docs`` named like these are replaced.
    """
    with open(byte_level, "rb") as a, open(piece_model, "rb") as b:
        contents = a.read(), b.read()
    both = lambda: tokenizers(*contents)
    taken = {part.split()[0] for part in ALIGNED.split("<")[0].split(", ")} | {"_row"}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*kept, F.col(text).alias("_text"))
    is_long = F.coalesce(F.octet_length("_text") > LONG, F.lit(False))
    short = add_columns(source.where(~is_long), "_text", ALIGNED, align_short(both), kept, ALIGN_BYTES)
    long = stored(source.where(is_long).withColumn("_row", F.monotonically_increasing_id()))
    return short.unionByName(long.select("_row", *kept).join(align_long(long, both, "_text"), "_row").drop("_row"))


# ---------------------------------------------------------------- the corpus

def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids the number of texts that link it, and whether no pair of its ``a`` has more."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per ``_row`` of ``aligned`` that has links: those that are the best of their ``a`` (``n_best``), and the sum of all their counts.

    A bounded number of the commonest pairs, which make up most links, is sent
    to all tasks. Links of other pairs are joined by pair; none of these is in many texts.
    """
    level = F.floor(F.log2("count") * 8)
    levels = pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total = np.cumsum([r["count"] for r in levels])
    lowest = next((r.level + 1 for r, n in zip(levels, total) if n > COMMON_PAIRS), 0)
    common = F.broadcast(pairs.where(level >= lowest))
    links = aligned.select("_row", F.explode("links").alias("l")).select("_row", "l.*")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    found = links.join(common, ["a", "b"]).groupBy("_row").agg(*sums)
    if lowest:
        rare = links.join(common.select("a", "b"), ["a", "b"], "left_anti").join(pairs.where(level < lowest), ["a", "b"])
        found = found.unionByName(rare.groupBy("_row").agg(*sums)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's aligned tokens in numbers, and how usual its links are in all documents."""
    aligned = align(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers),
                    tokenizer_path("piece_bpe_32k.model", tokenizers), keep=["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("_row", F.monotonically_increasing_id()))
    scores = score_links(aligned, stored(pair_counts(aligned)))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.join(scores, "_row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
