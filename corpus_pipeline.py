"""Prepare a text corpus for training, stage by stage.

Each stage is a function of a session, the documents that the stage before
left, and the folder with the tables. ``run`` writes every stage's documents to
the shared folder in ``spark.checkpoint.dir`` and reads them again, so a later
stage never repeats an earlier one. Ids of documents may be missing or repeated:
rows are told apart by a stored number, ``_row``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm import mixing, simhash_groups, tiling, token_files, toxicity
from pantau.llm.texts import read_table
from pantau.session import require_checkpoint_dir


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for each row (``_row``), unless an earlier stage has numbered them."""
    return docs if "_row" in docs.columns else docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, numbered for the stages that read them."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, model)
    kept = scored.where(F.col("score") < 0.5).drop("score").withColumn("_row", F.monotonically_increasing_id())
    return kept.withColumnRenamed("_score", "score") if "score" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id; of several with that id, the first."""
    docs = with_row_numbers(docs)
    groups = simhash_groups.group_near(simhash_groups.add_fingerprints(docs, keep=["_row"]), key="_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.join(docs.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first)
    return docs.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold most of a benchmark item."""
    leaks = tiling.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring good prose to nine tenths of the tokens by repeating documents; none is lost."""
    docs = with_row_numbers(docs)
    labelled = mixing.quality_domains(read_table(spark, folder, "labels"))
    rated = mixing.mix(docs, labelled, {"good": 0.9, "poor": 0.1}, least=1.0, keep=["doc_id", "_row"])
    often = rated.where("copies > 1").select("_row", F.col("copies").alias("_copies"))
    repeated = docs.join(often, "_row", "left").withColumn("_i", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
    return repeated.select(*[c for c in docs.columns if c != "_row"])


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left, and list where each document's tokens lie."""
    return token_files.token_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("quality mix", mix_by_quality),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
