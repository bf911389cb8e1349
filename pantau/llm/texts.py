"""Shared steps over text columns: Arrow batches cut by bytes, word hashes, samples of labelled rows.

The functions that work on Arrow arrays run inside Spark tasks and treat a
NULL text as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Odd multiplier of the polynomial hashes, taken modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice the batches so that the texts of a slice hold about ``limit`` bytes; a slice has at least one row."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            slot = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
            cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    size, step = 1, int(base)
    while size < n:
        more = min(size, n - size)
        out[size:size + more] = out[:more] * np.uint64(step)
        size, step = size * 2, step * step % (1 << 64)
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A value for each byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = BYTE_VALUES[97:123]
#: Bytes of words: digits, letters and everything outside ASCII.
WORD_BYTE = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)


def word_hashes(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, A-Z like a-z, and the index of each text's first word.

    ``data`` and ``starts`` are what ``text_bytes`` returns. Words are runs of the
    bytes that ``letters`` marks: letters and digits by default. A word's hash is a difference of running sums, so no
    word is handled on its own.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    change = inside[1:] != inside[:-1]
    edge = starts[1:-1]
    both = edge[(edge > 0) & (edge < len(data))]
    both = np.unique(both[inside[both] & inside[both + 1]])  # a text ends and the next begins within a run
    begins = np.flatnonzero(change & inside[1:])
    ends = np.flatnonzero(change & inside[:-1])
    if len(both):
        begins, ends = np.sort(np.concatenate([begins, both])), np.sort(np.concatenate([ends, both]))
    power = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(FOLDED[data] * power[:-1], out=sums[1:])
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    hashes = (sums[ends] - sums[begins]) * powers(len(data) + 1, inverse)[begins]
    return mix(hashes + (ends - begins).astype(np.uint64)), np.searchsorted(begins, starts)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i]`` to ``starts[i] + lengths[i] - 1``, one run after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


def sample_rows(rows: DataFrame, key: str, most: int, per: str | None = None) -> DataFrame:
    """About ``most`` of the rows (of each value of ``per``, if given), chosen by a hash of ``key``.

    The rows are counted first, from the columns needed for that alone; if
    there are fewer than ``most``, all of them are returned.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if per is None:
        return rows.where(draw < most / max(rows.count(), 1))
    share = F.lit(float(most)) / F.count(F.lit(1))
    shares = rows.where(F.col(per).isNotNull()).groupBy(per).agg(share.alias("_share"))
    return rows.join(shares, per).where(draw < F.col("_share")).drop("_share")


def add_columns(docs: DataFrame, text: str, outputs: str, make: Callable[[pa.Array], list],
                keep: list[str] | None = None, limit: int = BATCH_BYTES) -> DataFrame:
    """``docs`` with the columns ``outputs`` (a DDL string) that ``make`` returns for an Arrow array of texts.

    ``keep`` names the columns to return besides, all if not given. Columns of
    ``docs`` named like an output are replaced.
    """
    added = StructType.fromDDL(outputs)
    taken = {name.lower() for name in added.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    read = list(dict.fromkeys([*kept, text]))
    schema = StructType([*docs.select(*kept).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text, limit):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, make(batch.column(text)))], names=schema.names)

    return docs.select(*read).mapInArrow(run, schema)
