"""Aligned tokens against the tokenizers' own libraries, token by token. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pantau.llm import alignment
from pantau.llm.encoders import tokenizer_path
from pantau.llm.texts import by_bytes
from tests.llm.test_text_jobs import ODD, prose

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
TEXTS = [*ODD, "<|endoftext|> and </s> <unk>", "not ▁ rebuilt", "東京都の朝、 été's end\n\n next", " lead", "trail \n", "a", "▁", "don't  'quote' 12 345,6",
         prose(1, 400), prose(1, 400) + "\n" + "été 東京 " * 90, "q" * 700 + " " + prose(2, 200) + "東京" * 200]


def plainly(texts: list) -> list[tuple]:
    """Groups and links by walking over the tokens of both libraries."""
    model, library = SentencePieceProcessor(model_file=B), Tokenizer.from_file(A)
    library.encode_special_tokens = True
    letters = alignment.byte_of_letter()
    names = {i: bytes(letters[c] for c in t) for t, i in json.load(open(A))["model"]["vocab"].items()}
    found = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        tokens = [[(i, names[i]) for i in a], [(i, piece(i)) for i in b]]
        if any(b"".join(t for _, t in some) != (" " + (text or "")).encode() for some in tokens):
            found.append([])
            continue
        ends = [[sum(len(t) for _, t in some[:k + 1]) for k in range(len(some))] for some in tokens]
        groups = defaultdict(lambda: ([], []))
        for side in (0, 1):
            for (i, _), end in zip(tokens[side], ends[side]):
                groups[min(e for e in set(ends[0]) & set(ends[1]) if e >= end)][side].append(i)
        found.append([groups[e] for e in sorted(groups)])
    return found


def test_groups_links_and_counts(spark, monkeypatch):
    groups = plainly(TEXTS)
    links = [Counter((a, b) for g in some for a in g[0] for b in g[1]) for some in groups]
    shown = [";".join("|".join(",".join(map(str, side)) for side in g) for g in some) for some in groups]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    for long in (1 << 16, 300, 64):
        monkeypatch.setattr(alignment, "LONG", long)
        rows = alignment.align(docs, A, B).orderBy("doc_id").collect()
        assert [r.groups for r in rows] == shown
        assert [{(l.a, l.b): l.times for l in r.links} for r in rows] == links
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links) for r in rows] == [
            (sum(len(g[0]) for g in some), sum(len(g[1]) for g in some), len(some), sum(n.values())) for some, n in zip(groups, links)]


def test_scores_of_links(spark, scratch_dir, monkeypatch):
    links = [Counter((a, b) for g in some for a in g[0] for b in g[1]) for some in plainly(TEXTS)]
    counts = Counter(pair for some in links for pair in some)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for common in (1 << 20, 20):
        monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
        rows = alignment.aligned_documents(spark, scratch_dir).orderBy("doc_id").collect()
        assert [(r.n_best, r.count_sum) for r in rows] == [
            (sum(n for (a, b), n in some.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in some.items())) for some in links]
    assert rows[0].groups_sha256 == "" and rows[-1].groups_sha256 != hashlib.sha256().hexdigest()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert alignment.aligned_documents(spark, f"{scratch_dir}/none").count() == 0


def test_memory_of_many_different_words():
    with open(A, "rb") as a, open(B, "rb") as b:
        both = alignment.Tokenizers(a.read(), b.read())
    texts = [" ".join(f"w{i * 997 + k * k:x}" for k in range(3000)) for i in range(300)]
    make, batch = alignment.align_short(lambda: both), pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    n = sum(len(make(part.column(0))[0]) for part in by_bytes([batch], "text", alignment.ALIGN_BYTES))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts) and peak < 300 << 20
