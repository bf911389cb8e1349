"""Language of documents by rank-order profiles.

A language's profile lists its most frequent letter groups (one to three
letters, blanks at word edges included) by frequency. A text is ranked the same way; its
distance to a profile is how many places its groups are out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantau.llm.texts import add_columns, by_bytes, read_table, sample_rows
from pantau.llm.toxicity import held_out

PROFILE = 300
#: Texts of each language that its profile is made from at most, about.
TEXTS_PER_LANGUAGE = 3000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point of the basic plane a number from 1 if it is a letter, else 0."""
    return np.array([c % 1021 + 1 if chr(c).isalpha() else 0 for c in range(1 << 16)], np.int32)


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Groups of one to three letters of all texts, as numbers, and where each text's groups start."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    own = letters()[points & 0xFFFF]
    if len(beyond := np.flatnonzero(points >> 16)):
        found, place = np.unique(points[beyond], return_inverse=True)
        own[beyond] = np.array([c % 1021 + 1 if chr(c).isalpha() else 0 for c in found.tolist()], np.int32)[place]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = np.insert(own, starts, 0)  # a blank before each text and at the end
    starts = starts + np.arange(len(starts))
    keep = np.ones(len(own), bool)
    keep[1:] = (own[1:] > 0) | (own[:-1] > 0)
    keep[starts] = True
    starts, own = (np.cumsum(keep) - 1)[starts], own[keep]
    a, b, c = own[:-2], own[1:-1], own[2:]
    groups = np.zeros((len(own), 3), np.int32)
    groups[:-2, 0] = np.where(b > 0, b, 0)
    groups[:-2, 1] = np.where((a > 0) | (b > 0), a << 10 | b | 1 << 30, 0)
    groups[:-2, 2] = np.where(b > 0, a << 20 | b << 10 | c, 0)
    return groups.ravel(), starts * 3


def ranked(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups, most frequent first (of equally frequent ones the lower number), and their counts."""
    found, counts = np.unique(groups[groups != 0], return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return found[order], counts[order]


@dataclass
class Profiles:
    languages: list[str]
    groups: np.ndarray  # of all profiles, ascending
    ranks: np.ndarray  # groups x languages; PROFILE where a language doesn't have the group

    def closest(self, texts: pa.Array) -> list[list]:
        """For each text the language at the least distance, and 1 minus that distance as a share of the largest."""
        groups, starts = letter_groups(texts)
        names, scores = [], []
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            own = ranked(groups[a:b])[0][:PROFILE]
            if not len(own) or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            place = np.minimum(np.searchsorted(self.groups, own), len(self.groups) - 1)
            rank = np.where((self.groups[place] == own)[:, None], self.ranks[place], PROFILE)
            off = np.where(rank == PROFILE, PROFILE, np.abs(rank - np.arange(len(own))[:, None])).sum(0)
            best = int(off.argmin())
            names.append(self.languages[best])
            scores.append(1 - float(off[best]) / (PROFILE * len(own)))
        return [pa.array(names, pa.string()), scores]


def learn_profiles(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text",
                   most: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Count letter groups over a sample of each language's texts; rows without a language don't count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            groups, starts = letter_groups(batch.column(text))
            spoken = batch.column(language).to_numpy(zero_copy_only=False)
            row_language = np.repeat(spoken, np.diff(starts))
            for name in set(spoken):
                found, counts = ranked(groups[:starts[-1]][row_language == name])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                                 names=["language", "letters", "n"])

    rows = sample_rows(docs.select(key, language, text).where(F.col(language).isNotNull()), key, most, per=language)
    counts = rows.select(language, text).mapInArrow(count, "language string, letters int, n long")
    best = Window.partitionBy("language").orderBy(F.desc("n"), "letters")
    found = (counts.groupBy("language", "letters").agg(F.sum("n").alias("n"))
             .withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < PROFILE).toPandas())
    languages, groups = sorted(set(found.language)), np.unique(found.letters.to_numpy(np.int32))
    ranks = np.full((len(groups), len(languages)), PROFILE)
    ranks[np.searchsorted(groups, found.letters), [languages.index(x) for x in found.language]] = found["rank"]
    return Profiles(languages, groups, ranks)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); a text without letters is ``und`` with score 0."""
    return add_columns(docs, text, "lang_pred string, score double", profiles.closest, keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning, to measure on."""
    docs, aside = read_table(spark, folder, "documents"), held_out("doc_id", 4, 2)
    found = identify(docs, learn_profiles(docs.where(~aside)), keep=["doc_id"])
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score")
