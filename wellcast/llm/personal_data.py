"""Personal data in texts: fixed rules, widened by a skip-chain conditional random field.

The rules find e-mail and IP addresses, card and phone numbers.  They miss what is
written in another way, runs into its neighbours or lacks its mark, such as a phone
number repeated without its country code.  Every word with a digit or an at sign is
therefore labelled by a random field: neighbouring words are linked, and so are distant
words that hold the same number or mailbox, so that what is found in one place is found
in the others.  Words inside the rules' own matches keep the rules' label.

The field is trained on the corpus itself, piece by piece: how often words of a shape,
neighbours and repeated words have which labels by the rules.  A word that the rules pass
over, though they match the same number elsewhere in the text, teaches nothing.  Labels
are inferred by loopy message passing, for all texts of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored
from wellcast.llm.words import chunks, lists

KINDS = ("email", "ip", "card", "phone")
#: Digits that a span may have, by kind.
DIGITS = {"email": (0, 1 << 30), "ip": (4, 12), "card": (13, 19), "phone": (7, 15)}
SURE = 0.9
ROUNDS = 12
#: A repeated number links words if it has so many digits; longer ones are compared by their last digits.
LEAST_SAME, LAST_SAME = 4, 7
#: Label of words that training leaves out.
OPEN = -1

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_REST = re.compile(r"\S*")
_RUNS = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_AROUND = "!\"#$%&'*,-./:;<=>?[\\]^_`{|}~"
_SIGNS = "+().-/:,"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octet(part: str) -> bool:
    return len(part := part.lstrip("0")) < 4 and int(part or 0) < 256


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed rules as (kind, start, end), by kind and then place."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for m in _DOTTED.finditer(text):
        start, parts = m.start(), m[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if all(map(_octet, four)):
                found.append((1, start, start + size))
            start += size + 1
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 15 and 16 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def marked_words(text: str) -> Iterator[tuple[int, int]]:
    """Words (runs without white space) that hold a digit or an at sign, without punctuation around them."""
    at = 0
    while m := _MARK.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        at = _REST.match(text, m.start()).end()
        word = text[start:at]
        left = len(word) - len(word.lstrip(_AROUND))
        core = word.strip(_AROUND)
        if core:
            yield start + left, start + left + len(core)


def shape(word: str, digits: str) -> str:
    """What a word looks like; there are at most some ten thousand shapes."""
    if "@" in word:
        return "@." if "." in word[word.rindex("@"):] else "@"
    rest = set(_NOT_DIGIT.sub(lambda m: m[0], word)) - set("0123456789")
    if any(c.isalpha() for c in rest):
        return "letters"
    runs = _RUNS.findall(word)
    signs = "".join(s for s in _SIGNS if s in rest)[:3]
    checked = "L" if 12 < len(digits) < 20 and luhn(digits) else ""
    address = "I" if len(runs) == 4 and signs == "." and all(map(_octet, runs)) else ""
    return f"{min(len(runs), 5)}/{min(len(digits), 20)}{signs}{'?' * (len(rest) > len(signs))}{checked}{address}"


def _same(word: str, digits: str) -> str | None:
    """What a repeated word has in common with its other occurrences."""
    if "@" in word:
        return word[:word.index("@") + 1].lower()
    return digits[-LAST_SAME:] if len(digits) >= LEAST_SAME else None


def _annotate(text: str) -> tuple[list, list]:
    """The rules' matches, and per marked word: start, end, label, digits, next to the last, same as, shape."""
    spans, words = rule_spans(text), []
    label = [(a, b, kind + 1) for kind, a, b in sorted(spans, key=lambda s: s[1])]
    seen: dict[str, int] = {}
    matched, keys = set(), []
    after, i = -1, 0
    for n, (start, end) in enumerate(marked_words(text)):
        while i < len(label) and label[i][1] <= start:
            i += 1
        inside = next((kind for a, b, kind in label[i:i + len(KINDS)] if a < end and b > start), 0)
        word = text[start:end]
        digits = _NOT_DIGIT.sub("", word)
        same = _same(word, digits)
        twin = seen.get(same, -1) if same else -1
        keys.append(same)
        if same:
            seen[same] = n
            if inside:
                matched.add(same)
        words.append((start, end, inside, len(digits), int(0 <= start - after <= 2), twin, shape(word, digits)))
        after = end
    return spans, [(*w[:2], OPEN, *w[3:]) if not w[2] and k in matched else w for k, w in zip(keys, words)]


_SPAN = "array<struct<kind:int,start:int,end:int>>"
_WORDS = ("start", "end", "label", "digits", "near", "twin")


def _spans(rows: list[list[tuple[int, int, int]]]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.array([s for r in rows for s in r], np.int32).reshape(-1, 3)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(flat[:, i]) for i in range(3)], names=["kind", "start", "end"]))


def annotated(docs: DataFrame) -> DataFrame:
    """Per document the rules' matches (``base``) and its marked words, one list for each of their properties."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = [_annotate(t or "") for t in part.column("text").to_pylist()]
                words = [w for _, w in found]
                offsets = np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "base": _spans([s for s, _ in found]),
                    **{name: lists([[x[i] for x in w] for w in words], pa.int32()) for i, name in enumerate(_WORDS)},
                    "shape": pa.ListArray.from_arrays(offsets, pa.array([x[-1] for w in words for x in w], pa.string()))})

    columns = ", ".join(f"{name} array<int>" for name in _WORDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, base {_SPAN}, {columns}, shape array<string>")


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.asarray(batch.column(name).flatten())


def _links(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Neighbours, then repeated words, as pairs of places in the batch's flat lists."""
    sizes = np.asarray(batch.column("start").value_lengths())
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    near, twin = np.flatnonzero(_flat(batch, "near")), _flat(batch, "twin")
    again = np.flatnonzero(twin >= 0)
    return [(near - 1, near), (begin[again] + twin[again], again)]


class Field:
    """Log potentials of shapes, of neighbours and of repeated words."""

    def __init__(self, shapes: dict[str, np.ndarray], pairs: np.ndarray):
        size = len(KINDS) + 1
        labels = sum(shapes.values(), np.zeros(size)) + 1
        share = labels / labels.sum()
        self.unknown = np.log(share)
        self.shapes = {s: np.log((n + share) / (n.sum() + 1)) for s, n in shapes.items()}
        expected = np.outer(share, share)
        # Until the corpus shows more, neighbours are independent and repeated words mostly agree.
        prior = np.stack((expected, 0.99 * np.diag(share) + 0.01 * expected))
        both = pairs + pairs.transpose(0, 2, 1) + prior
        self.links = np.log(both / both.sum(axis=(1, 2), keepdims=True) / expected)

    def marginals(self, batch: pa.RecordBatch) -> np.ndarray:
        """The probability of every label for each marked word of the batch."""
        fixed = _flat(batch, "label")
        own = np.array([self.shapes.get(s, self.unknown) for s in batch.column("shape").flatten().to_pylist()])
        own = own.reshape(len(fixed), len(self.unknown))
        own[fixed > 0] = -30
        own[fixed > 0, fixed[fixed > 0]] = 0
        links = _links(batch)
        a, b = (np.concatenate([pair[i] for pair in links]) for i in (0, 1))
        strength = np.repeat(self.links, [len(x) for x, _ in links], axis=0)
        source, sink = np.concatenate((a, b)), np.concatenate((b, a))
        strength = np.concatenate((strength, strength.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(a))
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS if len(source) else 0):
            belief = own.copy()
            np.add.at(belief, sink, sent)
            told = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + strength, axis=1)
            sent = (sent + told - np.logaddexp.reduce(told, axis=1, keepdims=True)) / 2
        np.add.at(own, sink, sent)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def fit(table: DataFrame) -> Field:
    """Train the field on all ``annotated`` texts; the driver receives counts of shapes and of label pairs."""
    size = len(KINDS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size * size), np.int64)
        for batch in batches:
            label = _flat(batch, "label")
            for kind, (a, b) in enumerate(_links(batch)):
                sure = (label[a] >= 0) & (label[b] >= 0)
                a, b = a[sure], b[sure]
                total[kind] += np.bincount(label[a] * size + label[b], minlength=size * size)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(total.size), "n": total.ravel()})

    pairs = np.zeros(2 * size * size)
    for pair, n in table.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    shapes: dict[str, np.ndarray] = {}
    words = table.select(F.explode(F.arrays_zip("shape", "label")).alias("w")).select("w.shape", "w.label")
    for name, label, n in words.where("label >= 0").groupBy("shape", "label").count().collect():
        shapes.setdefault(name, np.zeros(size))[label] = n
    return Field(shapes, pairs.reshape(2, size, size))


def _added(kinds: list[int], starts: list[int], ends: list[int], digits: list[int], near: list[int],
           fixed: list[int]) -> list[tuple[int, int, int]]:
    """Spans of neighbouring words with one label, outside the rules' matches."""
    spans: list[list[int]] = []
    last = 0
    for kind, start, end, n, close, known in zip(kinds, starts, ends, digits, near, fixed):
        kind = 0 if known > 0 else kind
        most = DIGITS[KINDS[kind - 1]][1]
        if kind and kind == last and close and kind > 2 and spans[-1][3] + n <= most:
            spans[-1][2:] = [end, spans[-1][3] + n]
        elif kind:
            spans.append([kind - 1, start, end, n])
        last = kind
    return [(k, a, b) for k, a, b, n in spans if DIGITS[KINDS[k]][0] <= n <= DIGITS[KINDS[k]][1]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: spans (``kind``, ``start``, ``end``) of every whole ``text``.

    Places count code points from 0, ``end`` is exclusive.  ``base`` holds the matches
    of the fixed rules by kind and place, ``added`` what the random field finds beside
    them with a probability of at least ``SURE``.  Null and empty texts have none.
    Rows are judged one by one, so null and repeated ids do no harm.
    """
    table = stored(annotated(docs))
    field = docs.sparkSession.sparkContext.broadcast(fit(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = field.value.marginals(batch)
            kinds = np.where(chance.max(axis=1, initial=0) >= SURE, chance.argmax(axis=1), 0).tolist()
            columns = [_flat(batch, c).tolist() for c in ("start", "end", "digits", "near", "label")]
            offsets = np.concatenate(([0], np.cumsum(np.asarray(batch.column("start").value_lengths())))).tolist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "base": batch.column("base"),
                "added": _spans([_added(kinds[a:b], *[c[a:b] for c in columns]) for a, b in zip(offsets, offsets[1:])])})

    def named(spans: str):
        return F.transform(spans, lambda s: F.struct(
            F.element_at(F.lit(list(KINDS)), s.kind + 1).alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias(spans)

    return table.mapInArrow(run, f"doc_id long, base {_SPAN}, added {_SPAN}").select("doc_id", named("base"), named("added"))
