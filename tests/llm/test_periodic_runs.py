"""Runs of repeated words against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from pantau.llm.periodic_runs import collapse_runs, runs_of, summarise_runs


def brute(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of at least four smallest periods and six words."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 12))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        texts = [made_up(rng) for _ in range(rng.randint(1, 4))]
        flat, owner = np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        expected, shift = [], 0
        for text in texts:
            expected += [(a + shift, b + shift, q) for a, b, q in brute(text)]
            shift += len(text)
        assert runs_of(flat, owner) == expected


def test_collapsed_texts_and_odd_rows(spark):
    texts = [None, "", " \n ", "a b " * 5 + "c", "no  run\there", "x " * 5, "x y " * 6, "x " * 3000, "same", "same",
             "one two three four " + "ho " * 7 + "ha " * 7]
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = collapse_runs(rows).orderBy("doc_id").collect()
    assert [r.collapsed for r in found] == ["", "", "", "a b c", "no run here", "x x x x x", "x y", "x", "same", "same",
                                            "one two three four ho ha"]
    assert [tuple(r) for r in found[3].runs] == [(0, 10, 2)]
    last = summarise_runs(collapse_runs(rows, keep=["doc_id"])).orderBy("doc_id").collect()
    assert (last[-1].n_runs, last[-1].start, last[-1].length, last[-1].period, last[-1].exponent_milli) == (2, 4, 7, 1, 7000)
    assert last[-1].runs_sha256 == hashlib.sha256(b"4,7,1\n11,7,1\n").hexdigest()
    assert last[0].start is None and last[0].runs_sha256 == last[1].collapsed_sha256 == hashlib.sha256().hexdigest()
    assert collapse_runs(rows.limit(0)).count() == 0
