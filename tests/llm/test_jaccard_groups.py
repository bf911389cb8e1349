"""Groups of similar texts against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pantau.llm import jaccard_groups
from pantau.llm.jaccard_groups import bands, group_similar, signatures
from tests.llm.test_text_jobs import ODD, prose


def brute(texts: list) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_similar_sets_have_more_keys_in_common_than_they_can_spare():
    rng = np.random.default_rng(4)
    draw = lambda n: np.unique(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
    for size in [*range(5, 60), 90, 151, 400, 1234]:
        for _ in range(12):
            base, more = draw(size), draw(size)
            # As many shingles as two similar sets may not share, all added, all removed or some of each.
            extra = rng.integers(0, size * 15 // 85 + 1)
            gone = next(g for g in range(size, -1, -1) if 100 * (size - g) >= 85 * (size + extra))
            a, b = base, np.unique(np.concatenate([base[rng.permutation(len(base))[gone:]], more[:extra]]))
            _, _, _, keys, even, odd = signatures([a, b])
            keys = [np.array(k) for k in keys.to_pylist()]
            shared = np.intersect1d(*keys)
            common = [int((shared % 2 == side).sum()) for side in (0, 1)]
            assert np.array_equal(a, b) or common[0] > max(even.tolist()) or common[1] > max(odd.tolist())


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    passage, texts = prose(77, 60), [*ODD, "a b", "A  b", "one two three four", "ONE two three four"]
    for i in range(25):
        words = prose(100 * seed + i, rng.choice([3, 6, 9, 20, 60, 150])).split()
        if i % 3 == 0:
            words += passage.split()
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(5)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = group_similar(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute(texts)


def test_missing_and_repeated_keys(spark):
    rows = [(None, prose(1, 30)), (4, prose(1, 30)), (4, prose(1, 30)), (None, prose(2, 30)), (9, None), (None, "")]
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in found)) == [(0, 0), (0, 0), (0, 4), (4, 4), (4, 4), (9, 9)]
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_cover_all_linked_sizes():
    known = bands()
    for small in range(1, 3000):
        band = np.searchsorted(known[:, 0], small, "right") - 1
        assert small * 100 // jaccard_groups.SIMILAR <= known[band, 1]


def test_keys_are_dealt_out_once(spark, scratch_dir):
    rows = [(i, [i // 2 * 2, i // 3 * 2, 100 + 2 * i], 0, 0) for i in range(12)]
    spark.createDataFrame(rows, "node long, keys array<long>, spare_even long, spare_odd long").write.parquet(f"{scratch_dir}/signed")
    signed = spark.read.parquet(f"{scratch_dir}/signed")
    met = jaccard_groups.meeting_nodes(signed, signed)
    own = [[key for key in keys if sum(key in other for _, other, _, _ in rows) > 1] for _, keys, _, _ in rows]
    assert sorted(map(tuple, met.collect())) == sorted((key, i) for i, keys in enumerate(own) for key in keys)
    plan = met._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode") == 1
