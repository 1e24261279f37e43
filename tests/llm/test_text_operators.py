"""Text operators against brute-force versions on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import textwrap
from collections import Counter

import pytest
import sentencepiece
import tiktoken
import xxhash

from wellcast.llm import bpe_codec, decontamination, license_scan, line_dedup, simhash_dedup, substring_dedup, token_counts
from wellcast.llm.components import connected_components

WORDS = "tide gravel lantern orchid müde ñandú copper Sill brisk 42 owl".split()


def _texts() -> list[str | None]:
    draw = random.Random(11)
    passage = " ".join(draw.choice(WORDS) for _ in range(14))
    texts: list[str | None] = [" ".join(draw.choice(WORDS) for _ in range(n)) for n in (0, 1, 3, 9, 40, 80, 200)]
    texts += [f"{texts[4]} {passage} {texts[2]}", f"{passage}\n\t{texts[5]}", texts[5], texts[5], "owl " * 30, passage]
    return [*texts, None, "", " \n ", "one two three one two three one two three one two three"]


def _docs(spark, texts=None):
    rows = [(i, t, "x", 1, "kept") for i, t in enumerate(_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, count int, seed string")


@pytest.mark.parametrize("window,seed", [(6, 3), (5, 5), (8, 2)])
def test_repeated_windows_match_brute_force(spark, window, seed):
    texts = [(t or "").encode().split() for t in _texts()]
    seen = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in substring_dedup.drop_repeats(_docs(spark), window, seed).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        hit = {j for s in range(len(words) - window + 1) if seen[tuple(words[s:s + window])] > 1
               for j in range(s, s + window)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in hit).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(hit), kept)


def test_later_line_blocks_go_and_first_ones_stay(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\nc\ny", "p\np\np\np\np", "a\nb", None, "", "a\nb\nc"]
    got = {r.doc_id: (r.text, r.n_removed, r.words) for r in line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {0: ("a\nb\nc\nd", 0, "x"), 1: ("x\ny", 4, "x"), 2: ("p\np\np", 2, "x"), 3: ("a\nb", 0, "x"),
                   4: (None, 0, "x"), 5: ("", 0, "x"), 6: ("", 3, "x")}


def test_groups_match_all_pairs(spark):
    texts = _texts()
    prints = []
    for t in texts:
        words = (t or "").encode().translate(bytes.maketrans(b"S", b"s")).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 2]), 42) for i in range(max(1, len(words) - 1))]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0)
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = simhash_dedup.near_duplicates(_docs(spark), shingle=2).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == dict(enumerate(zip(prints, group)))


def test_a_large_group_of_near_fingerprints_is_one_component(spark):
    draw = random.Random(3)
    near = {0x1234_5678_9ABC_DEF0 ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for _ in range(1500)}
    far = [draw.getrandbits(63) for _ in range(200)]
    prints = spark.createDataFrame([(p,) for p in {*near, *far}], "print long")
    links = simhash_dedup.near_links(prints, 4)
    assert links.count() < 30 * len(near)
    groups = connected_components(links).where(f"component = {min(near)}")
    assert {r.node for r in groups.collect()} == near
    with pytest.raises(ValueError):
        simhash_dedup.near_links(prints, 5)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_phrases_and_near_places(spark):
    items = spark.createDataFrame([(1, "Tide gravel, lantern orchid copper"), (2, "owl"), (3, None), (4, "brisk unknown")],
                                  "item_id long, text string")
    texts = ["x TIDE gravel lantern; y", "gravel tide lantern", "OWL müde", None, "", "tide owl gravel lantern orchid copper"]
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in
           decontamination.contamination(_docs(spark, texts), items, size=3).collect()}
    assert got == {0: (5, 3, ["1"]), 1: (3, 0, []), 2: (2, 1, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (6, 5, ["1", "2"])}
    near = {r.doc_id: sorted({(f.exact, f.item_ids[0]) for f in r.found}) for r in
            decontamination.find_phrases(_docs(spark, texts), items, size=3, slop=1).collect()}
    assert (False, 1) in near[1] and (True, 1) in near[0] and near[3] == []


def test_exact_and_near_phrases_match_brute_force(spark):
    draw = random.Random(5)
    words = "a b c d e f the owl Ñu x9".split()
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([0, 2, 5, 9, 30, 60]))) for _ in range(60)]
    items = [(n, " ".join(draw.choice(words) for _ in range(draw.choice([1, 2, 3, 5, 7])))) for n in range(12)]
    items += [(20, "owl owl owl"), (21, "unseen a b c"), (22, None)]
    size, slop, changed = 4, 1, 1
    lower = [t.split() for t in texts]
    cut = {n: [t.split()[i:i + size] for i in range(max(1, len(t.split()) - size + 1))] for n, t in items if t}

    def near(text, phrase):
        need = max(2, len(set(phrase)) - (changed if len(phrase) == size else 0))
        span = len(phrase) + 2 * slop
        return any(len(set(phrase) & set(text[i:i + span])) >= need for i in range(max(1, len(text) - span + 1)))

    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in decontamination.contamination(
        docs, spark.createDataFrame(items, "item_id int, text string"), size, slop, changed).collect()}
    for i, text in enumerate(lower):
        hit, exact, close = set(), set(), set()
        for n, parts in cut.items():
            for part in parts:
                places = [j for j in range(len(text) - len(part) + 1) if text[j:j + len(part)] == part]
                hit |= {j + k for j in places for k in range(len(part))}
                exact |= {str(n)} if places else set()
                close |= {str(n)} if near(text, part) else set()
        r = got[i]
        assert (r.n_words, r.n_hit, r.item_ids, r.near_item_ids) == (len(text), len(hit), sorted(exact), sorted(close - exact))
    plain = {r.doc_id: (r.n_hit, r.item_ids) for r in decontamination.contamination(
        docs, spark.createDataFrame(items, "item_id int, text string"), size).collect()}
    assert plain == {i: (r.n_hit, r.item_ids) for i, r in got.items()}


def test_a_repeated_document_keeps_its_phrases(spark):
    items = spark.createDataFrame([(1, "tide gravel lantern")], "item_id long, text string")
    docs = _docs(spark, ["x tide gravel lantern", "owl"])
    got = decontamination.contamination(docs.union(docs).union(docs), items, size=3).collect()
    assert sorted((r.doc_id, r.n_hit, r.item_ids) for r in got) == [(0, 3, ["1"])] * 3 + [(1, 0, [])] * 3


def test_a_quote_with_one_changed_word_is_near(spark):
    words = [f"w{i}" for i in range(15)]
    items = spark.createDataFrame([(7, " ".join(words)), (8, "owl tide")], "item_id long, text string")
    one, two = [*words], [*words]
    one[7] = two[6] = two[8] = "other"
    texts = [" ".join(["a", *w, "z"]) for w in (words, one, two)] + ["owl", " ".join([*words[:7], "new", *words[7:]])]
    docs = _docs(spark, texts)
    got = {r.doc_id: (r.n_hit, r.item_ids, r.near_item_ids) for r in
           decontamination.contamination(docs, items, slop=1, changed=1).collect()}
    assert got == {0: (15, ["7"], []), 1: (0, [], ["7"]), 2: (0, [], []), 3: (0, [], []), 4: (0, [], ["7"])}


def test_licence_notices(spark):
    texts = ["Released under the MIT License.", "word\nThis work is licensed under the GNU General Public License, version 3!",
             "a licence to sing", None, ""]
    got = {r.doc_id: [(x.line, x.license) for x in r.licenses] for r in license_scan.scan_licenses(_docs(spark, texts)).collect()}
    assert got == {0: [(0, "MIT")], 1: [(-1, "GPL-3.0"), (1, "GPL-3.0")], 2: [], 3: [], 4: []}


def test_licences_across_lines_inside_lines_and_complete(spark):
    full = license_scan.complete_texts()
    mit, header = full["MIT text"], license_scan.TEMPLATES["Apache-2.0 2"]
    wrapped = "\n".join(f"# {line}" for line in textwrap.wrap(header, 40))
    texts = ["Copyright 2020 Jane Doe. Released under the MIT License.", f"code\n{wrapped}\n" + "\n".join(f"row {i}" for i in range(90)),
             "\n".join(textwrap.wrap(mit, 78)), "owl " * 300 + "\n" + full["GPL-3.0 text"],
             "Released under the MIT License. Licensed under CC BY 4.0.", "the license is under the table"]
    docs = _docs(spark, texts)
    got = sorted((r.doc_id, [(x.line, x.license) for x in r.licenses]) for r in
                 license_scan.scan_licenses(docs.union(docs.where("doc_id = 0"))).collect())
    assert got == [(0, [(0, "MIT")]), (0, [(0, "MIT")]), (1, [(1, "Apache-2.0")]), (2, [(-1, "MIT"), (0, "MIT")]),
                   (3, [(-1, "GPL-3.0"), (1, "GPL-3.0")]), (4, [(0, "CC-BY-4.0"), (0, "MIT")]), (5, [])]


ODD = ["", None, "  two  spaces\n\n x ", "a" * 3000, "ab" * 700, "it's we'll 12345 ½ \x1c \x00 end", "日本語 😀 é" * 40,
       "<s> <|endoftext|> </s>", "word " * 500, "   x\u0085y"]


def test_byte_tokens_equal_the_library_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=bpe_codec.PATTERN, special_tokens={}, mergeable_ranks=ranks)
    texts = [*ODD, *_texts()]
    rows = bpe_codec.decode_ids(bpe_codec.encode_texts(_docs(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_piece_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, *_texts()]
    for r in token_counts.count_tokens(_docs(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))


def test_empty_tables(spark):
    docs, items = _docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.drop_repeats(docs, 5, 2).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert simhash_dedup.near_duplicates(docs).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    assert license_scan.scan_licenses(docs).count() == 0
    assert [r.n_hit for r in decontamination.contamination(_docs(spark, ["some text"]), items).collect()] == [0]
