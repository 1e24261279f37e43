"""Top-k search, page texts and the quality classifier on small rows built here."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from wellcast.llm import html_extraction, quality_classifier, topk_search


def test_top_k_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "RANGE", 40)
    monkeypatch.setattr(topk_search, "TILE", 5)
    draw = random.Random(2)
    rows = [(i, [draw.randint(-3, 3) for _ in range(4)], 0) for i in range(150)]
    rows += [(200 + i, [1, 1, 1, 1], 0) for i in range(30)] + [(300, [1, 2], 0), (301, None, 0), (302, [1, None, 2, 3], 0)]
    rows += [(303, [2**40, -(2**21), 5, 7], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>, score int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
           topk_search.top_k(vectors, F.col("vec_id") % 10 == 0, 5).collect()}
    whole = [(i, v) for i, v, _ in rows if v and len(v) == 4 and None not in v]
    expected = {}
    for q, a in whole:
        if q % 10 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:5]
            expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == expected
    assert topk_search.top_k(vectors.limit(0), F.lit(True), 5).count() == 0


def test_articles_without_what_surrounds_them(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>Caf&eacute; {0}</h1>"
            "<p>One <b>two</b>\n three<p>Four &lt; five<div class='comments'>nice</div><script>if (a<b) x()</script>"
            "</article><footer>foot")
    plain = ("<body><div class=top-menu>Home</div><div id=w><div class=story><p>A longer made up text, number {0}</p>"
             "<p>and its second part {0}{0}</p></div><div class=box>Call us</div></div></body>")
    rows = [(i, "http://a.test/x", page.format(i)) for i in range(3)]
    rows += [(10 + i, "https://b.test?q", plain.format(i)) for i in range(4)]
    rows += [(20, None, "just text"), (21, "http://a.test", None), (22, "http://c.test", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in html_extraction.main_texts(pages).collect()}
    assert got == {**{i: f"Café {i}\nOne two three\nFour < five" for i in range(3)},
                   **{10 + i: f"A longer made up text, number {i}\nand its second part {i}{i}" for i in range(4)},
                   20: "just text", 21: "", 22: ""}


def test_marked_parts_that_hold_the_article_stay(spark):
    story = "<p>A longer made up text, number {0}</p><p>and its second part {0}{0}</p>"
    hosts = {
        "a.test": f"<div class='layout has-sidebar'><article>{story}</article><div class=sidebar>Links</div></div>",
        "b.test": f"<div id=page class='site header-fixed'><div class=menu>Home</div><div class=story>{story}</div></div>",
        "c.test": f"<article><div class='article-header'><h1>Title {{0}}</h1>by Jo</div>{story}</article>",
        "d.test": f"<div class=story><div class='story-header'><h1>Title {{0}}</h1>by Jo</div>{story}</div>"}
    rows = [(i, f"http://{host}/{i}", f"<body>{page.format(i)}</body>") for host, page in hosts.items() for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in html_extraction.main_texts(pages).collect():
        title = f"Title {r.page_id}\n" if r.url[7] in "cd" else ""
        n = r.page_id
        assert r.text == f"{title}A longer made up text, number {n}\nand its second part {n}{n}", r.url


def test_every_layout_of_a_host_gives_its_story(spark):
    def story(n):
        return f"<h1>Title {n}</h1><p>A longer made up text, number {n}, goes on here</p><p>and ends {n}{n}</p>"

    menu, box = "<div class=top><a>Home</a> <a>News</a></div>", "<div class=box>Call us any day</div>"
    card = "<article class=card>Read {0} next</article>"
    layouts = {
        "teasers.test": [f"<main>{{0}}{card}</main>", f"<main>{{0}}{card}{card}{card}</main>", f"<main>{{0}}{card}</main>"],
        "mixed.test": [f"{menu}<div class=story>{{0}}</div>{box}"] * 3 + [f"{menu}<article>{{0}}</article>{box}"],
        "two.test": [f"{menu}<div class=story>{{0}}</div>{box}"] * 2 + [f"{menu}<div class=report>{{0}}</div>{box}"] * 2}
    rows = []
    for host, pages in layouts.items():
        for page in pages:
            n = len(rows)
            html = page.replace("Read {0}", f"Read {n}").replace("{0}", story(n))
            rows.append((n, f"http://{host}/{n}", f"<body>{html}</body>"))
    for order in (rows, rows[::-1]):
        pages = spark.createDataFrame(order, "page_id long, url string, html string").coalesce(1)
        for r in html_extraction.main_texts(pages).collect():
            n = r.page_id
            assert r.text == f"Title {n}\nA longer made up text, number {n}, goes on here\nand ends {n}{n}", r.url


def test_a_short_article_beside_a_long_advert(spark):
    page = "<body><div class=ad>Words of a long advert that changes, {0}{0}{0}</div><article><h1>T{0}</h1>{1}</article></body>"
    rows = [(i, "http://a.test/", page.format(i, "" if i == 3 else f"<p>{'long made up story ' * 9}{i}</p>")) for i in range(5)]
    got = {r.page_id: r.text for r in html_extraction.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3" and got[1].startswith("T1\nlong made up")


def test_very_long_mixed_pages_are_aligned():
    draw = random.Random(2)
    tags = ["p", "h2", "ul", "pre", "div", "section", "table", "blockquote"]
    one, two = ("<article>" + "".join(f"<{t}>text {i}</{t}>" for i, t in enumerate(draw.choices(tags, k=20_000))) + "</article>"
                for _ in range(2))
    wrapper = html_extraction.align(html_extraction.learn(one), html_extraction.learn(two))
    known = html_extraction.summary(wrapper)
    assert html_extraction.main_text(one, known).count("\n") == 19_999


def test_wrappers_fold_repeats_and_mark_what_is_optional():
    one, two = (html_extraction.learn(f"<ul>{'<li>x' * n}</ul>{more}") for n, more in ((2, ""), (5, "<p>end</p>")))
    wrapper = html_extraction.align(one, two)
    assert [p["label"] for p in wrapper] == ["ul", "p"] and wrapper[1]["maybe"]
    assert wrapper[0]["parts"][0]["many"] and wrapper[0]["parts"][0]["parts"][0]["text"] == "x"
    assert json.loads(json.dumps(wrapper)) == wrapper


def test_quality_is_learned_and_holds_on_unseen_rows(spark):
    draw = random.Random(4)
    good = "the river ran past old stone walls and the people sat near it".split()
    rows = []
    for i in range(600):
        words = [draw.choice(good) for _ in range(draw.randint(20, 80))]
        text = " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, int(i % 3 > 0), 1.0))
    docs = spark.createDataFrame([*rows, (900, None, 1, 0.0), (901, "", 0, 0.0)],
                                 "doc_id long, text string, quality int, score double")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 600, F.col("quality")).alias("quality"))
    got = quality_classifier.quality_scores(docs, labels).join(labels, "doc_id").collect()
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    unseen = [r for r in got if r.held_out and r.quality is not None]
    assert sum((r.score >= 0.5) == bool(r.quality) for r in unseen) >= 0.98 * len(unseen) > 50
    none = quality_classifier.quality_scores(docs, labels.limit(0)).collect()
    assert {r.score for r in none} == {quality_classifier.NEUTRAL}


def test_isotonic_levels():
    assert quality_classifier.isotonic([1, 1, 2], [0.2, 0.8, 0.5]).tolist() == pytest.approx([0.2, 0.6, 0.6])
