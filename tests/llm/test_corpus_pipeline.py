"""Corpus stages on rows whose ids are repeated or missing. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import scratch_dir, spark
from tests.llm.test_text_jobs import prose


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark, scratch_dir):
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80)),
            (None, prose(2, 80)), (3, prose(3, 80)), (3, prose(4, 80)), (9, prose(5, 80)), (8, prose(5, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir).select("doc_id", "text").collect()
    wanted = [(1, prose(1, 80)), (None, prose(2, 80)), (3, prose(3, 80)), (3, prose(4, 80)), (8, prose(5, 80))]
    assert sorted(map(tuple, kept), key=str) == sorted(wanted, key=str)


def test_rows_that_share_an_id_are_not_multiplied_by_each_other(spark, scratch_dir):
    poor = "!! ?? $$ " * 20
    spark.createDataFrame([(i, int(i % 2)) for i in range(100)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    texts = [(i, prose(i, 50) if i % 2 else poor + prose(i, 40)) for i in range(100)]
    shared = [(1000, prose(1000 + i, 50)) for i in range(20)]
    alone = [(2000 + i, prose(1000 + i, 50)) for i in range(20)]
    mixed = lambda more: corpus_pipeline.mix_by_quality(
        spark, spark.createDataFrame(texts + more, "doc_id long, text string"), scratch_dir).where("doc_id >= 1000").count()
    assert 20 < mixed(shared) < 1.5 * mixed(alone)
