"""Each stage of the corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

GOOD = "the river ran past old stone walls and the people sat near it with bread and salt all evening long".split()


def _text(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(GOOD) + str(draw.randrange(50)) * (i % 7 == 0) for i in range(n))


@pytest.fixture(scope="module")
def source(spark, scratch):
    draw = random.Random(8)
    folder = os.path.join(scratch, "corpus")
    texts = [_text(draw, 60) if i % 3 else " ".join("!!" + w.upper() for w in _text(draw, 60).split()) for i in range(300)]
    rows = [(i, t, "en", "x", len(t)) for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (None, texts[2] + " by the sea", "en", "x", 9), (None, _text(draw, 80), "en", "x", 9), (900, None, "en", "x", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    leak = " ".join(texts[4].split()[20:40])
    spark.createDataFrame([(0, leak)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_ids_are_made_unique_and_kept(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    ids = _ids(corpus_pipeline.one_row_each(docs))
    assert len(ids) == len(set(ids)) == 303 and sum(i < 0 for i in ids) == 2
    good = corpus_pipeline.keep_good_text(spark, docs, source)
    kept = _ids(good)
    assert good.columns == docs.columns and len(kept) == len(set(kept)) and sum(i < 0 for i in kept) == 2
    assert sum(i % 3 > 0 for i in range(300) if i in kept) > 190 and not [i for i in kept if 0 <= i < 300 and i % 3 == 0]


def test_later_stages_cut_what_they_name(spark, source):
    draw = random.Random(9)
    lines = [_text(draw, 9) for _ in range(8)]
    texts = ["\n".join(lines), "\n".join([*lines[:4], _text(draw, 30)]), _text(draw, 50), _text(draw, 50)]
    texts.append(texts[3])
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_lines(spark, docs, source).collect()}
    assert cut[0].text == texts[0] and cut[1].text == texts[1].split("\n")[-1] and cut[1].n_chars == len(cut[1].text)
    assert _ids(corpus_pipeline.keep_one_of_each_group(spark, docs, source)) == [0, 1, 2, 3]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{source}/documents.parquet").where("doc_id < 9"), source)
    assert 4 not in _ids(clean) and {2, 3, 5} <= set(_ids(clean))
    tokens = corpus_pipeline.encode(spark, docs, source)
    assert _ids(tokens) == [0, 1, 2, 3, 4] and all(len(r.ids) for r in tokens.select("ids").collect())
