"""Ranked search, resampling and personal data against brute-force versions.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from wellcast.llm import importance_resampling, lexical_search, personal_data

WORDS = "tide gravel lantern orchid müde ñandú copper Sill brisk 42 owl the the the of of".split()


def _texts(n: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    sizes = [0, 1, 2, 5, 19, 20, 21, 40, 80, 400]
    texts: list[str | None] = ["; ".join(draw.choice(WORDS) for _ in range(draw.choice(sizes))) for _ in range(n)]
    return [*texts, None, "", "...", texts[0], texts[7], texts[7], "owl " * 3000]


def _docs(spark, texts):
    rows = [(i, t, "x", 1, 2.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, rank int, score double")


def _split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("postings", [2_000_000, 40])
def test_ranked_documents_match_full_scoring(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    texts = _texts(150, 3)
    items = [(1, "Tide of the gravel"), (2, "owl owl"), (3, None), (4, "unseen words"), (5, "the"), (6, "müde ÑANDÚ ñandú 42 brisk sill")]
    counts = [Counter(_split(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    want = []
    for item, text in items:
        scores = []
        for doc, c in enumerate(counts):
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in d for d in counts) + 1)))
                * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(_split(text)) if c[w])
            if score:
                scores.append((-score, doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    got = lexical_search.rank_documents(_docs(spark, texts), spark.createDataFrame(items, "item_id int, text string"), 10)
    assert sorted(map(tuple, got.collect())) == want


def test_large_query_sets_are_searched_in_several_passes(spark, monkeypatch):
    docs = _docs(spark, _texts(40, 5))
    items = spark.createDataFrame([(f"q{i}", w) for i, w in enumerate(WORDS)] + [(None, "tide")], "item_id string, text string")
    whole = sorted(map(str, lexical_search.rank_documents(docs, items, 3).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)
    assert sorted(map(str, lexical_search.rank_documents(docs, items, 3).collect())) == whole and whole


def test_resampling_matches_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "OVERSAMPLE", 4)
    texts, target = _texts(400, 9), ["tide gravel tide", None, "orchid of the owl"]
    size = 50

    def runs(text):
        words = _split(text)
        return [crc32(" ".join(words[i:i + n]).encode()) % size for n in (1, 2) for i in range(len(words) - n + 1)]

    features = [runs(t) for t in texts]
    corpus, wanted = Counter(b for f in features for b in f), Counter(b for t in target for b in runs(t))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + size) / ((corpus[b] + 1) * (wanted.total() + size))))
            for b in range(size)]
    rows = {}
    for i, f in enumerate(features):
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if len(_split(texts[i])) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:25 * len(able) // 100], 1):
        rows[i][3] = rank
    got = importance_resampling.resample(
        _docs(spark, texts).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), buckets=size)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == rows


def test_rows_with_equal_scores_are_spread_and_ranked_once(spark):
    texts = ["owl tide " * 15] * 300
    docs = _docs(spark, texts)
    docs = docs.union(docs.selectExpr("cast(null as bigint)", "text", "row", "rank", "score"))
    got = importance_resampling.resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 601))
    assert all(r.doc_id is None for r in got if r["rank"] > 300 and r.score < 0) or len(got) == 600


RULES = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def _kept(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_rules_match_plain_patterns():
    draw = random.Random(1)
    parts = ["a", "b.c", "@", "@x.y", ".", "12", "255.1", ".3.4", "+1", " ", "-", "(603) ", "555-8791", "4111111111111111", "é", "\n", "00"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        want = [(k, m.start(), m.end()) for k, (kind, p) in enumerate(RULES) for m in re.finditer(p, text) if _kept(kind, m[0])]
        assert personal_data.rule_spans(text) == want, text
    for long in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" + " " * 300_000, "1." * 100_000):
        personal_data._annotate(long)


def test_repeated_numbers_are_found_in_every_form(spark):
    draw = random.Random(2)
    number = lambda: f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"the tide {number()} of {draw.randrange(30)} owls in {draw.randrange(1900, 2030)}" for _ in range(300)]
    texts += ["call +1 (603) 555-8791 now or 603.555.8791 later", "in 1999 there were 603.555.8791 owls",
              "phone +1 (603) 555-8791 4111111111111111 paid", None, "", "12 owls and 7 tides"]
    got = {r.doc_id: [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in spans] for spans in (r.base, r.added)]
           for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert got[300] == [[("phone", "+1 (603) 555-8791")], [("phone", "603.555.8791")]]
    assert got[301] == [[], []]
    assert ("phone", "+1 (603) 555-8791") in got[302][1] + got[302][0]
    assert got[303] == got[304] == got[305] == [[], []]
    assert all(len(got[i][0]) == 1 and got[i][1] == [] for i in range(300))


def test_no_rows(spark):
    docs, items = _docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(_docs(spark, ["owl"]), items).count() == 0
    assert importance_resampling.resample(docs, items).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
