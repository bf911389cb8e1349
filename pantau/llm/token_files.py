"""Token ids of a corpus in binary blocks, in document order, and the way back.

A token table is a Parquet folder with one row for each block:

* ``part``, ``block``: the order of the blocks; ``first_token``: ids in the part before this block;
* ``keys``: the documents' keys, ascending; ``n_tokens``: ids in the block;
* ``width`` and ``ids``: the ids of all documents in a row, little-endian, 2 or 4 bytes each;
* ``low_bits``, ``low``, ``high``, ``samples``: where each document ends, Elias-Fano coded.

Spark commits the blocks, so a lost executor leaves no half-written file, and
any store that Spark writes to will do.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from pantau.llm.boundaries import Boundaries
from pantau.llm.encoders import ENCODE_BYTES, encoder, tokenizer_path
from pantau.llm.texts import by_bytes, read_table
from pantau.session import require_checkpoint_dir

BLOCK_TOKENS = 1 << 18


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write a token table in ascending order of ``key``.

    A NULL text is an empty one, of which ``end_id`` remains. Rows with equal
    keys stay, in order of their texts; NULL keys come first.
    """
    with open(vocabulary, "rb") as file:
        content, kind = file.read(), os.path.splitext(vocabulary)[1]
    fields = [("part", IntegerType()), ("block", IntegerType()), ("first_token", LongType()),
              ("keys", ArrayType(docs.schema[key].dataType)), ("n_tokens", LongType()), ("width", IntegerType()),
              ("ids", BinaryType()), ("low_bits", IntegerType()), ("low", BinaryType()), ("high", BinaryType()),
              ("samples", BinaryType())]
    names = [name for name, _ in fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in by_bytes(batches, text, ENCODE_BYTES):
            ids, starts = encoder(content, kind).ids(batch.column(text))
            starts = starts + np.arange(len(starts))  # room for the end ids
            own = np.full(int(starts[-1]), end_id, np.uint32)
            inside = np.ones(len(own), bool)
            inside[starts[1:] - 1] = False
            own[inside] = ids
            slot = starts[:-1] // BLOCK_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                some = own[starts[a]:starts[b]]
                ends = Boundaries.of(starts[a + 1:b + 1] - starts[a])
                width = 2 if some.max() < 1 << 16 else 4
                row = [part, block, before, batch.column(key).slice(a, b - a), len(some), width,
                       some.astype(f"<u{width}").tobytes(), ends.low_bits, ends.low, ends.high, ends.samples]
                keys = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), row[3])
                yield pa.RecordBatch.from_arrays(
                    [keys if name == "keys" else pa.array([value], pa.int64() if isinstance(of, LongType) else pa.int32())
                     if not isinstance(value, bytes) else pa.array([value])
                     for (name, of), value in zip(fields, row)], names=names)
                block, before = block + 1, before + len(some)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(key, text).repartitionByRange(partitions, key).sortWithinPartitions(key, text)
     .mapInArrow(encode, StructType([StructField(*f) for f in fields])).write.parquet(path))


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """One row for each document of a token table: its key (``doc_key``), ``start`` (ids of all documents before
    it), ``n_tokens``, ``ids_crc32`` (checksum of the ids as 4-byte numbers) and, if asked for, ``ids``."""
    blocks = spark.read.parquet(path)
    # One number for each partition that wrote: what comes before a part is known to every task.
    totals = dict(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = dict(zip(sorted(totals), np.cumsum([0, *(totals[p] for p in sorted(totals))]).tolist()))
    key = blocks.schema["keys"].dataType.elementType
    schema = StructType([StructField("doc_key", key), StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids_crc32", LongType())] + [StructField("ids", ArrayType(IntegerType()))] * ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys = batch.column("keys").slice(i, 1).flatten()
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "keys"}
                ends = Boundaries(len(keys), row["low_bits"], row["low"], row["high"], row["samples"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                own = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                sums = [zlib.crc32(own[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                out = [keys, pa.array(starts + row["first_token"] + before[row["part"]]), pa.array(ends - starts),
                       pa.array(sums, pa.int64())]
                if ids:
                    out.append(pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), own.view(np.int32)))
                yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return blocks.drop("block", "n_tokens").mapInArrow(decode, schema)


def token_table(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' tokens to a new folder beside the checkpoints, and list what it holds."""
    spark = docs.sparkSession
    path = f"{require_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, path, tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=0)
    return read_tokens(spark, path, ids=False).withColumnRenamed("doc_key", "doc_id")


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the encoded corpus, with a checksum of them."""
    return token_table(read_table(spark, folder, "documents"))
