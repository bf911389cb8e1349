"""Corpus jobs against brute-force versions, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pantau.llm import encoders, fingerprints, languages, mixing, repeats, simhash_groups, tiling, token_counts, token_files, toxicity, wrappers
from pantau.llm.boundaries import Boundaries
from pantau.llm.encoders import tokenizer_path
from pantau.llm.repeats import remove_repeats
from pantau.llm.suffix_order import suffix_array

WORDS = "river stone window garden letter market winter candle bridge forest engine silver".split()
#: NULL, empty, blank, repeated spaces, other white space, characters outside ASCII, equal texts.
ODD = [None, "", "  ", " a  b \n c ", "one two  three ", "été ÉTÉ 東京 🙂", "same text", "same text", "x" * 3000]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def frame(spark, texts, extra="score double, simhash string, n_tokens string"):
    """Documents with these texts, and columns named like the jobs' own."""
    return spark.createDataFrame([(i, t, 1.5, "mine", None) for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def test_suffixes_are_in_order():
    rng = random.Random(3)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_take_about_as_long_as_a_few_sorts():
    numbers = np.frombuffer(prose(8, 40_000).encode(), np.uint8).tolist() + [0]
    times = [time.process_time()]
    for sort in (lambda: [sorted(range(len(numbers)), key=numbers.__getitem__) for _ in range(5)], lambda: suffix_array(numbers)):
        sort()
        times.append(time.process_time())
    assert times[2] - times[1] < times[1] - times[0]


def test_boundaries_round_trip():
    for numbers in ([], [0], [5, 5, 5], list(range(0, 90_000, 450)), [0, 1 << 30]):
        coded = Boundaries.of(numbers)
        assert coded.values().tolist() == numbers == [coded.select(i) for i in range(len(numbers))]


def test_token_counts_and_files_agree_with_the_libraries(spark, scratch_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    texts = [*ODD, prose(1, 3000), "<|endoftext|> and 'quotes'"]
    counted = token_counts.count_tokens(frame(spark, texts), tokenizer_path("piece_bpe_32k.model"), keep=["doc_id"])
    plain = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(plain.encode(t or "")) for i, t in enumerate(texts)}
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_tokens(frame(spark, texts), f"{scratch_dir}/tokens", path, end_id=0)
    rows = token_files.read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    library = Tokenizer.from_file(path)
    assert [r.ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_repeats_match_brute_force(spark):
    passage = prose(5, 60)
    texts = [*ODD, prose(1, 80) + passage + prose(2, 40), passage + prose(3, 9), prose(4, 50), prose(4, 50), prose(6, 30) + " " + prose(6, 30)]
    data = [(t or "").encode() for t in texts]
    runs: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 199):
            runs[text[i:i + 200]] = runs.get(text[i:i + 200], 0) + 1
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame(spark, texts)).collect()}
    for key, text in enumerate(data):
        gone = {j for i in range(len(text) - 199) if runs[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert got[key] == bytes(c for j, c in enumerate(text) if j not in gone), key


def test_repeats_of_anchors_with_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_STRETCHES", 0)
    test_repeats_match_brute_force(spark)
    pieces = spark.createDataFrame([(i, 10, bytearray(b"%d" % i + b"run" * 70)) for i in range(9)], "doc long, begin int, piece binary")
    spans = repeats.compare_runs(pieces, 200)
    assert sorted(map(tuple, spans.collect())) == [(i, 11 + k, 211 + k) for i in range(9) for k in range(11)]
    # Each run moves once, with no join of the runs and their counts.
    assert "Join" not in spans._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", [0, 8])
def test_few_runs_of_a_common_passage_are_compared_one_by_one(spark, monkeypatch, most):
    """Made-up texts around a line too short to repeat, around a long passage, and copies of a text with one letter changed."""
    line, passage, copied = prose(20, 30)[:90], prose(21, 90)[:290], prose(22, 120)
    texts = [f"{prose(100 + i, 50)}{line}{prose(200 + i, 50)}" for i in range(12)]
    texts += [f"{prose(300 + i, 50)}{passage}{prose(400 + i, 50)}" for i in range(12)]
    texts += [f"{copied[:at]}#{copied[at + 1:]}" for at in range(150, 450, 25)]
    compared, compare = [], repeats.compare_runs
    monkeypatch.setattr(repeats, "SORTED_STRETCHES", most)
    monkeypatch.setattr(repeats, "compare_runs", lambda pieces, length: compared.append(pieces) or compare(pieces, length))
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame(spark, texts)).collect()}
    runs = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
    for key, text in enumerate(texts):
        gone = {j for i in range(len(text) - 199) if runs[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert got[key].decode() == "".join(c for j, c in enumerate(text) if j not in gone), key
    listed = Counter()
    for piece in compared[0].collect():
        listed[piece.doc] += len(piece.piece) - 199
    # Where a passage ends, one part of a stretch is in doubt, of 12 runs at most. Without parts all 137 runs would be listed.
    assert 0 < max(listed.values()) <= 100


def test_near_fingerprints_are_grouped_like_all_pairs(spark):
    rng = random.Random(2)
    prints = [0, 0]
    for _ in range(60):
        prints.append(rng.getrandbits(64))
        for _ in range(3):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "doc_id long, simhash long")
    assert {r.doc_id: r.component_id for r in simhash_groups.group_near(rows).collect()} == dict(enumerate(group))


def test_near_fingerprints_are_counted_like_all_pairs(spark):
    rng = random.Random(4)
    prints = [0, 0]
    for _ in range(8):
        prints.append(rng.getrandbits(128))
        prints += [prints[-1] ^ sum(1 << b for b in rng.sample(range(128), n)) for n in range(1, 30)]
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(signed(p >> 64), signed(p % (1 << 64))) for p in prints], "high long, low long")
    for radius in (0, 4, 17, 23):
        found = {(r.high % (1 << 64)) << 64 | r.low % (1 << 64): r.n_near for r in fingerprints.count_near(rows, rows, radius).collect()}
        assert found == {p: sum((p ^ q).bit_count() <= radius for q in prints) for p in prints}


def test_copies_with_a_few_other_words_are_near(spark):
    text = prose(11, 200).split()
    texts = [" ".join(text), " ".join([*text[:60], "another", *text[61:140], "word", *text[141:]]), prose(12, 200)]
    prints = fingerprints.fingerprints(frame(spark, texts), ["doc_id"]).checkpoint()
    near = fingerprints.count_near(prints, prints)
    assert [r.n_near for r in prints.join(near, ["high", "low"]).orderBy("doc_id").collect()] == [2, 2, 1]


def test_reordered_leaks_are_found_and_others_left(spark):
    item = prose(9, 40).split()
    reordered = " ".join(item[20:] + ["between"] + item[:20]).upper()
    docs = frame(spark, [*ODD, f"before {reordered} after", prose(10, 200), " ".join(item[:15])])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = tiling.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found] == [(len(ODD), 1, 2, 1.0)]


def test_toxicity_and_languages_of_odd_rows(spark):
    texts = [prose(i, 40) + (" vermin" if i % 2 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, None)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts), labels)
    scores = [r.score for r in toxicity.score(frame(spark, [*ODD, prose(900, 40), prose(901, 40) + " Vermin!"]), model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[-1] > 0.5 > scores[-2]
    spoken = spark.createDataFrame([(1, "the cat and the dog with this", "en"), (2, "der Hund und die Katze mit dem", "de"), (3, "?", None)],
                                   "doc_id long, text string, lang string")
    found = languages.identify(frame(spark, [None, "12 !", "the dog and this", "und der Hund"]), languages.learn_profiles(spoken))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["und", "und", "en", "de"]


def test_rates_meet_the_wanted_shares(spark):
    texts = [prose(i, 50) if i % 4 else "!! ?? $$ " * 20 + prose(i, 40) for i in range(200)]
    labelled = spark.createDataFrame([(i, "good" if i % 4 else "poor") for i in range(100)], "doc_id long, domain string")
    for least in (0.0, 1.0):
        rows = mixing.mix(frame(spark, texts), labelled, {"good": 0.9, "poor": 0.1}, least).collect()
        total = sum(r.rate * r.n_tokens for r in rows)
        assert sum(r.rate * r.n_tokens * r.posteriors[0] for r in rows) / total == pytest.approx(0.9, abs=0.01)
        assert min(r.rate for r in rows) >= least


def test_main_text_with_and_without_an_article_element(spark):
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class="wrap"><div class="sidebar">side</div>
    <{0}><h2>Head {1}</h2><p>Text   {1} &amp; more<br>here<p>Next {1}</{0}></div><div id="comments">nice</div><script>"</p>"</script>"""
    rows = [(i, f"http://{host}.example/{i}", page.format(tag, f"of number {i} " * 9)) for host, tag in (("a", "article"), ("b", "div"))
            for i in range(4)] + [(9, None, None), (10, "", ""), (11, "http://a.example/", "<p"), (12, "no url", "plain & simple")]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        number = ("of number %d " % r.page_id * 9).strip()
        expected = {9: "", 10: "", 11: "", 12: "plain & simple"}.get(r.page_id, f"Head {number}\n\nText {number} & more here\n\nNext {number}")
        assert (r.text, r.n_chars) == (expected, len(expected))


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert remove_repeats(docs).count() == 0
    assert simhash_groups.group_near(simhash_groups.add_fingerprints(docs, keep=["doc_id"])).count() == 0
    assert tiling.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert languages.identify(docs, languages.learn_profiles(spark.createDataFrame([], "doc_id long, text string, lang string"))).count() == 0
    assert toxicity.score(docs, toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(encoders, "KNOWN_PIECES", 4)
    with open(tokenizer_path("byte_bpe_50k.json"), "rb") as file:
        content = file.read()
    found, library = encoders.Encoder(content, ".json"), Tokenizer.from_str(content.decode())
    for text in ["one two three four", "", "five one six", "two seven one", "one two three four"]:
        ids, _ = found.ids(pa.array([text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_emoji_are_no_letters_of_a_language(spark):
    spoken = spark.createDataFrame([(1, "the cat and the dog with this", "en"), (2, "𐐷𐐲𐑌 𐐷𐐲𐑌𐑀", "deseret")], "doc_id long, text string, lang string")
    found = languages.identify(frame(spark, ["🙂🎉 🚀", "🙂 12 🎉", "🙂 the dog", "𐐷𐐲𐑌 🎉"]), languages.learn_profiles(spoken))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["und", "und", "en", "deseret"]
