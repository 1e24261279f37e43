"""Main text of web pages, found with wrappers learned from the pages of a host.

A page is a balanced stream of tokens: element starts, texts, element ends.  Pages of
one host mostly share a template, so their streams are aligned one after another into a
*wrapper*, a regular expression without alternatives:

* equal tokens stay;
* texts that differ become a text slot;
* tokens that only one side has become optional;
* neighbours of one kind become a repeated group.

Streams are balanced, so alignment goes level by level.  Texts that stay the same in the
wrapper are the host's template.  Each page is then read by itself, so one host may have
several layouts: the article is its ``article`` or ``main`` element, whichever has most of
the text that is not template, or else the innermost part with most of that text.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import Any
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored

#: Elements that never hold text of the article.
ASIDE = frozenset("head title nav aside footer form button select textarea iframe svg dialog menu object canvas".split())
#: Words in class, id or role that mark parts beside the article, unless the wrapper shows that one holds it.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer gdpr header menu modal nav navbar navigation newsletter notice popup promo "
    "recommended related replies search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Elements without an influence on blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr picture source link meta".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new one of these ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = ("article", "main")
DEPTH, HOSTS, RUN = 40, 2000, 4
GROUP = "( "

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|(?P<text>[^<]+|<)""",
    re.S | re.I)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


def _marked(label: str) -> bool:
    tag, *words = label.split(" ")
    return not label.startswith(GROUP) and tag not in (*MAIN, "body", "html") and not ASIDE_WORDS.isdisjoint(words)


def _label(tag: str, more: str) -> tuple[str, bool]:
    """The element's name with the words of its class, id and role; whether it seems to lie beside the article."""
    words = {w for m in _MARK.findall(more) for w in _WORD.findall(m.lower())} if more else set()
    label = " ".join([tag, *sorted(words)])
    return label, tag in ASIDE or tag == "header" or _marked(label)


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """``("<", label, aside)``, ``("#", text, False)`` and ``(">", tag, False)``, always balanced."""
    opened: list[str] = []
    for m in _TOKEN.finditer(page):
        if text := m["text"]:
            yield "#", text, False
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            if tag in opened:
                while True:
                    yield ">", (last := opened.pop()), False
                    if last == tag:
                        break
            continue
        label, aside = _label(tag, m["more"])
        if tag in VOID or tag in INLINE and not aside:
            yield ("#", " ", False) if tag == "br" else ("|", "", False) if tag == "hr" else ("#", "", False)
            continue
        ends = ENDS.get(tag, set() if tag in INLINE else {"p"})
        while opened and opened[-1] in ends:
            yield ">", opened.pop(), False
        opened.append(tag)
        yield "<", label, aside
    while opened:
        yield ">", opened.pop(), False


# A wrapper is a list of parts.  A part is {"label", "parts"}, with "maybe" (optional) and "many" (repeated).  Texts
# also have "text" (None for a slot), "size" (characters that are not template), "keys" (place and text, hashed, of what
# all pages have there) and "pages" (how many were compared).

def learn(page: str, template: frozenset[int] = frozenset()) -> list[dict[str, Any]]:
    """The wrapper of a single page, repeats folded; ``template`` holds the keys of texts known to be template."""
    levels: list[list[dict[str, Any]]] = [[]]
    places = [0]
    skipped = 0
    for kind, value, aside in tokens(page):
        if kind == "<":
            if skipped or value.split(" ")[0] in (*ASIDE, "header") or len(levels) > DEPTH:
                skipped += 1
            else:
                part = {"label": value, "parts": []}
                levels[-1].append(part)
                levels.append(part["parts"])
                places.append(crc32(value.encode(), places[-1]))
        elif kind == ">":
            if skipped:
                skipped -= 1
            else:
                levels.pop()
                places.pop()
                levels[-1][-1]["parts"] = fold(levels[-1][-1]["parts"])
        elif kind == "#" and not skipped and value.strip():
            text = " ".join(value.split())
            key = crc32(text.encode("utf-8", "surrogatepass"), places[-1])
            levels[-1].append({"label": "#", "parts": [], "text": text if len(text) < 80 else None,
                               "size": 0 if key in template else len(text), "keys": [key], "pages": 1})
    return fold(levels[0])


def _join(a: dict[str, Any], b: dict[str, Any], across: bool = False) -> dict[str, Any]:
    """One part for both, which are of one page or, ``across``, of different pages."""
    out = {"label": a["label"], "parts": align(a["parts"], b["parts"], across)}
    if a["label"] == "#":
        out["text"] = a["text"] if a["text"] == b["text"] else None
        out["size"] = a["size"] + b["size"]
        keys = set(a["keys"]) & set(b["keys"]) if across else {*a["keys"], *b["keys"]}
        out["keys"] = sorted(keys)
        out["pages"] = a["pages"] + b["pages"] if across else max(a["pages"], b["pages"])
    for mark in ("maybe", "many"):
        if a.get(mark) or b.get(mark):
            out[mark] = True
    return out


def _group(first: list[dict[str, Any]], second: list[dict[str, Any]], label: str) -> dict[str, Any]:
    return {"label": label, "parts": [_join(a, b) for a, b in zip(first, second)], "many": True}


def fold(parts: list[dict[str, Any]]) -> list[dict[str, Any]]:
    """``parts`` with neighbours that repeat, alone or as a run of up to ``RUN`` kinds, as one repeated part."""
    out: list[dict[str, Any]] = []
    for part in parts:
        if out and out[-1]["label"] == part["label"]:
            out[-1] = _join(out[-1], part) | {"many": True}
            continue
        out.append(part)
        for n in range(2, RUN + 1):
            labels = [p["label"] for p in out[-n:]]
            name = GROUP + ", ".join(labels)
            if len(out) > n and out[-n - 1]["label"] == name:
                out[-n - 1:] = [_group(out[-n - 1]["parts"], out[-n:], name)]
                break
            if len(out) >= 2 * n and [p["label"] for p in out[-2 * n: -n]] == labels:
                out[-2 * n:] = [_group(out[-2 * n: -n], out[-n:], name)]
                break
    return out


def _pairs(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal labels in both lists, ascending in each.

    Labels shared at both ends are paired first.  Between them the n-th occurrences of
    a label belong together, and the longest ascending run of such pairs is kept, so
    the cost is about that of sorting.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    there: dict[str, list[int]] = defaultdict(list)
    for j in range(len(b) - end - 1, start - 1, -1):
        there[b[j]].append(j)
    pairs = [(i, there[a[i]].pop()) for i in range(start, len(a) - end) if there.get(a[i])]
    lasts: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(lasts, j)
        lasts[k:k + 1], at[k:k + 1] = [j], [n]
        before.append(at[k - 1] if k else -1)
    middle = []
    n = at[-1] if at else -1
    while n >= 0:
        middle.append(pairs[n])
        n = before[n]
    return [(i, i) for i in range(start)] + middle[::-1] + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]


def align(a: list[dict[str, Any]], b: list[dict[str, Any]], across: bool = True) -> list[dict[str, Any]]:
    """A wrapper for both: parts that pair up are joined, all others are optional."""
    out, i, j = [], 0, 0
    for x, y in [*_pairs([p["label"] for p in a], [p["label"] for p in b]), (len(a), len(b))]:
        out += [p | {"maybe": True} for p in (*a[i:x], *b[j:y])]
        if x < len(a):
            out.append(_join(a[x], b[y], across))
        i, j = x + 1, y + 1
    return fold(out)


def template_keys(wrapper: list[dict[str, Any]]) -> list[int]:
    """Keys of the texts that all of the host's pages share where they have the part."""
    found = [k for p in wrapper if p.get("pages", 0) > 1 for k in p["keys"]]
    return sorted({*found, *(k for p in wrapper for k in template_keys(p["parts"]))})


def summary(wrapper: list[dict[str, Any]]) -> str:
    """What single pages need of their host's wrapper, as JSON: its template, and the marked parts that hold articles."""
    def changing(parts: list[dict[str, Any]]) -> list[dict[str, Any]]:
        return [p | {"parts": changing(p["parts"])} | ({"size": 0} if p.get("pages", 0) > 1 and p["keys"] else {}) for p in parts]

    return json.dumps([template_keys(wrapper), without_asides(changing(wrapper))[1]])


def _weight(part: dict[str, Any]) -> int:
    return part.get("size", 0) + sum(map(_weight, part["parts"]))


def _holds_article(part: dict[str, Any]) -> bool:
    """Whether a main element or a single article, not a list of teasers, is in ``part``."""
    return any(p["label"].split(" ")[0] in MAIN and not p.get("many") or _holds_article(p) for p in part["parts"])


def _new_heading(part: dict[str, Any]) -> bool:
    return any(p["label"].split(" ")[0] in HEADINGS and _weight(p) > 0 or _new_heading(p) for p in part["parts"])


def without_asides(wrapper: list[dict[str, Any]], host: Sequence[list[str]] = ()) -> tuple[list[dict[str, Any]], list[list[str]], list[list[str]]]:
    """``wrapper`` without the marked parts that lie beside the article.

    A marked part stays if it holds the article's element, if its path is in ``host``, or
    if it has at least half of the weight and there is no article's element.  Also returns the paths of the marked
    parts that stay, and of those that go but have a heading that changes from page to
    page, which is the article's title.
    """
    total = 0 if _holds_article({"parts": wrapper}) else sum(map(_weight, wrapper))
    kept: list[list[str]] = []
    titled: list[list[str]] = []

    def clean(parts: list[dict[str, Any]], above: list[str]) -> list[dict[str, Any]]:
        out = []
        for part in parts:
            path = above if part["label"].startswith(GROUP) else [*above, part["label"]]
            if _marked(part["label"]):
                if not (_holds_article(part) or path in host or 0 < total <= 2 * _weight(part)):
                    if "header" in part["label"].split(" ") and _new_heading(part):
                        titled.append(path)
                    continue
                kept.append(path)
            out.append(part | {"parts": clean(part["parts"], path)})
        return out

    return clean(wrapper, []), kept, titled


def article_path(wrapper: list[dict[str, Any]]) -> list[str]:
    """Labels from the root to the part that holds the article; empty for the whole page.

    An ``article`` or ``main`` element is taken if it has at least half of the text that
    is not template, an ``article`` before the ``main`` around it.
    """
    total = sum(map(_weight, wrapper))
    best: dict[str, tuple[int, list[str]]] = {}
    level = [([p["label"]], p) for p in wrapper]
    while level:
        for path, part in level:
            tag = part["label"].split(" ")[0]
            if tag in MAIN and _weight(part) > best.get(tag, (-1, []))[0]:
                best[tag] = _weight(part), [label for label in path if not label.startswith(GROUP)]
        level = [([*path, p["label"]], p) for path, part in level for p in part["parts"]]
    for tag in MAIN:
        if tag in best and 2 * best[tag][0] >= total:
            return best[tag][1]
    path: list[str] = []
    while wrapper and (total := sum(map(_weight, wrapper))):
        top = max(wrapper, key=_weight)
        if top["label"] == "#" or top.get("many") or 10 * _weight(top) < 7 * total:
            break
        path.append(top["label"])
        wrapper = top["parts"]
    return path


@lru_cache(maxsize=256)
def _known(host: str | None) -> tuple[frozenset[int], list[list[str]]]:
    keys, kept = json.loads(host or "[[], []]")
    return frozenset(keys), kept


def main_text(page: str, host: str | None = None) -> str:
    """The article's text in one page, given the ``summary`` of its host's wrapper."""
    template, marked = _known(host)
    wrapper = learn(page, template)
    if template and not any(map(_weight, wrapper)):  # copies of one page: nothing tells the article from the template
        wrapper = learn(page)
    wrapper, kept, titled = without_asides(wrapper, marked)
    return extract(page, article_path(wrapper), kept, titled)


def extract(page: str, path: list[str], kept: Sequence[list[str]] = (), titled: Sequence[list[str]] = ()) -> str:
    """The blocks of text under ``path``, or under any article or the whole page where it is missing.

    Marked parts are left out, except those at the paths ``kept`` and the headings of
    those at ``titled``.  Where the path does not lead to an ``article`` element, those
    inside it are teasers and are left out too.
    """
    teasers = bool(path) and not any(label.split(" ")[0] == "article" for label in path)
    blocks: dict[str, list[str]] = {"path": [], "main": [], "page": []}
    words: list[str] = []
    opened: list[tuple[str, bool]] = []  # of each open element: its label and whether it lies beside the article
    matched, inside, skipped, header = 0, 0, 0, 0

    def close_block() -> None:
        if words and (text := " ".join(html.unescape("".join(words)).split())):
            blocks["page"].append(text)
            if path and matched == len(path):
                blocks["path"].append(text)
            if inside:
                blocks["main"].append(text)
        words.clear()

    for kind, value, aside in tokens(page):
        if kind == "#":
            if not skipped:
                words.append(value)
            continue
        tag = value.split(" ")[0]
        inline = tag in INLINE
        if not inline:
            close_block()
        if kind == "<":
            title = tag == "header" and inside > 0
            aside = aside or teasers and tag == "article" and matched == len(path)
            if aside and not skipped and tag not in ASIDE and _marked(value):
                here = [*(label for label, _ in opened), value]
                aside = tag == "header" or here not in kept
                title = title or "header" in value.split(" ") and (inside > 0 or here in titled)
            if aside and title and not skipped:
                aside, header = False, header + 1  # an article's own header keeps its headings
                opened.append(("header", False))
                skipped += 1
                continue
            if header and tag in HEADINGS and skipped == 1:
                opened.append(("heading", False))
                skipped = 0
                continue
            opened.append((value, aside))
            skipped += aside
            if matched < len(path) and matched == len(opened) - 1 and path[matched] == value:
                matched += 1
            inside += tag in MAIN
        elif kind == ">":
            label, aside = opened.pop()
            if label == "header" and not aside:
                header, skipped = header - 1, skipped - 1
            elif label == "heading":
                skipped = 1
            else:
                skipped -= aside
                inside -= label.split(" ")[0] in MAIN
            matched = min(matched, len(opened))
    close_block()
    return "\n".join(blocks["path"] or blocks["main"] or blocks["page"])


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://|[/?#].*$", "", url or "", flags=re.I | re.S).lower()


def wrappers(pages: DataFrame, tasks: int = 64) -> DataFrame:
    """The wrapper of every host: ``host``, ``wrapper`` (JSON).

    Each task aligns the pages it reads, so a host sends on one wrapper per task, not
    its pages; those are aligned in two steps to keep a very large host in small groups.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[dict[str, Any]]] = {}

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "host": pa.array(list(known), pa.string()),
                "wrapper": pa.array([json.dumps(w) for w in known.values()], pa.string())})

        for batch in batches:
            for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
                if page:
                    host, new = _host(url), learn(page)
                    known[host] = align(known[host], new) if host in known else new
            if len(known) > HOSTS:
                yield sent()
                known.clear()
        yield sent()

    def together(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(group["wrapper"])
        wrapper = json.loads(texts[0])
        for text in texts[1:]:
            wrapper = align(wrapper, json.loads(text))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(wrapper)]})

    parts = pages.select("url", "html").mapInArrow(read, "host string, wrapper string")
    some = parts.withColumn("group", F.pmod(F.xxhash64("wrapper"), F.lit(tasks)))
    return some.groupBy("host", "group").applyInPandas(together, "host string, wrapper string").groupBy(
        "host").applyInPandas(together, "host string, wrapper string")


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article's ``text`` of every page.

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by a line feed.  Null and empty pages have an empty text; pages
    without a url count as one host.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [summary(json.loads(text)) for text in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "summary": pa.array(found, pa.string())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", known) for page, known in zip(
                batch.column("html").to_pylist(), batch.column("summary").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    known = stored(wrappers(pages).mapInArrow(summaries, "host string, summary string"))
    host = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?is)^[a-z][a-z0-9+.-]*://|[/?#].*$", ""))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host")).join(
        known, "host", "left").select("page_id", "url", "html", "summary").mapInArrow(
        cut, "page_id long, url string, text string")
