"""Toxicity of documents: a factorization machine over hashed words.

An additive model gives every word a fixed weight. The factorization machine
also learns what words do together: an insult beside the name of a group can
weigh more than both on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm import factorization
from pantau.llm.texts import add_columns, read_table, sample_rows, text_bytes, word_hashes

#: Labelled documents that the model is fitted on at most, about.
TRAINING_ROWS = 20_000


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words of each text, and where each text starts."""
    hashes, starts = word_hashes(*text_bytes(texts))
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), starts


def distinct_terms(texts: pa.Array) -> list[pa.Array]:
    hashes, starts = terms(texts)
    own = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
    flat = np.concatenate(own) if own else np.zeros(0, np.int32)
    return [pa.ListArray.from_arrays(np.cumsum([0, *map(len, own)]).astype(np.int32), flat)]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
        most: int = TRAINING_ROWS) -> factorization.FactorizationMachine:
    """Fit the model on about ``most`` documents that ``labels`` (key, 0/1 label) marks.

    A document labelled more than once is toxic if one of its labels says so;
    NULL labels don't count. Without labels every document scores the same.
    """
    marks = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("_label"))
    sample = sample_rows(marks, key, most)
    # The sample has about ``most`` rows of a key and a number, whatever the size of the tables.
    rows = docs.select(key, text).join(F.broadcast(sample), key)
    found = add_columns(rows, text, "terms array<int>", distinct_terms, keep=["_label"]).toArrow()
    column = found.column("terms").combine_chunks()
    starts = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return factorization.train(column.flatten().to_numpy(zero_copy_only=False), starts,
                               found.column("_label").to_numpy())


def score(docs: DataFrame, model: factorization.FactorizationMachine, text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is toxic; NULL and empty texts get
    the score of a text without any known word."""
    return add_columns(docs, text, "score double", lambda texts: [model.scores(*terms(texts))], keep)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(True))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from training, to measure on."""
    docs, aside = read_table(spark, folder, "documents"), held_out("doc_id", 5, 0)
    model = fit(docs, read_table(spark, folder, "labels").where(~aside))
    scored = score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
