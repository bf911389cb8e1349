"""Token counts of documents, without keeping the tokens."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.encoders import ENCODE_BYTES, encoder, tokenizer_path
from pantau.llm.texts import add_columns, read_table


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text, both 0 for a NULL or empty one.

    ``vocabulary`` is a tokenizer's file: .json (tokenizers) or .model
    (sentencepiece). It is read here and sent to the tasks. Each task encodes
    batches of about the same number of bytes, long texts cut where the
    tokenizer never joins characters, and returns lengths only.
    """
    with open(vocabulary, "rb") as file:
        content, kind = file.read(), os.path.splitext(vocabulary)[1]

    def count(texts: pa.Array) -> list:
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), encoder(content, kind).counts(texts)]

    return add_columns(docs, text, "n_bytes long, n_tokens long", count, keep, ENCODE_BYTES)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizers),
                           keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
