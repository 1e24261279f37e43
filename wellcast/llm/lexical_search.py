"""The best documents for each query text, by a Best Position Algorithm over impact lists.

A term's impact on a document is what it adds to the document's score.  The list of a
term holds documents by falling impact.  All lists of a query are read from the top;
each document met is looked up in the other lists at once, which also marks its places
there.  The first place of a list not yet seen bounds what any unseen document can get
from it.  When these bounds add up to less than the k-th best score, the rest cannot
matter.

Documents are searched in blocks that fit a task's memory, each with its own lists; a
block starts with the k-th score that the task has reached before it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored
from wellcast.llm.words import chunks, lists, plain_words

#: Postings of one block, some 40 bytes each.
BLOCK_POSTINGS = 2_000_000
#: Query terms sent to tasks at once, in bytes; larger query sets are searched in several passes.
QUERY_BYTES = 64 << 20


def _terms(items: DataFrame) -> DataFrame:
    """Every different term of each item: ``item_id``, ``term`` (UTF-8)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(plain_words(t.as_py()))) for t in batch.column("text").cast(pa.binary())]
            rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows)), pa.array([w for r in words for w in r], pa.binary())],
                names=["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(
        run, f"item_id {items.schema['item_id'].dataType.simpleString()}, term binary").distinct()


def _counted(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document its number of terms and the counts of those in ``vocabulary``, a broadcast dictionary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            for part in chunks(batch, "text"):
                sizes, terms, counts = [], [], []
                for text in part.column("text").cast(pa.binary()):
                    words = plain_words(text.as_py())
                    met = [(number[w], n) for w, n in Counter(words).items() if w in number]
                    sizes.append(len(words))
                    terms.append([t for t, _ in met])
                    counts.append([n for _, n in met])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), lists(terms, pa.int32()), lists(counts, pa.int32())],
                    names=["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<int>")


class Block:
    """Impact lists over some documents, and a table for direct access to them."""

    def __init__(self, names: np.ndarray, sizes: np.ndarray, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        damp = 10 + 90 * sizes * n_docs // max(n_terms, 1)
        impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damp[rows]))
        useful = np.flatnonzero(impact)
        useful = useful[np.lexsort((-impact[useful], terms[useful]))]
        self.names, self.docs, self.impact = names, rows[useful], impact[useful]
        self.starts = np.searchsorted(terms[useful], np.arange(len(weights) + 1))
        keys = terms[useful].astype(np.int64) * len(names) + self.docs
        self._place = np.argsort(keys)
        self._keys = keys[self._place]

    def search(self, query: np.ndarray, k: int, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents here and those given by ``scores`` and ``found`` (names), best first."""
        query = query[self.starts[query + 1] > self.starts[query]]
        first, ends = self.starts[query], self.starts[query + 1]
        unseen = first.copy()
        shift = np.cumsum(ends - first) - (ends - first) - first
        seen, known = np.zeros((ends - first).sum() + 1, bool), np.zeros(len(self.names), bool)
        depth, step = 0, 2 * k
        while len(query):
            top = [self.docs[a + depth: min(a + depth + step, b)] for a, b in zip(first.tolist(), ends.tolist())]
            new = np.concatenate(top)
            new = np.unique(new[~known[new]])
            known[new] = True
            keys = query[:, None] * len(self.names) + new
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            there = self._keys[at] == keys
            place = self._place[at]
            seen[(place + shift[:, None])[there]] = True
            scores = np.concatenate((scores, np.where(there, self.impact[place], 0).sum(axis=0)))
            found = np.concatenate((found, self.names[new]))
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
            depth, step = depth + step, 2 * step
            for i, (a, b) in enumerate(zip(unseen.tolist(), ends.tolist())):
                rest = seen[a + shift[i]: b + shift[i]]
                unseen[i] = a + (rest.argmin() if len(rest) and not rest.all() else len(rest))
            open_ = unseen < ends
            if not open_.any() or (len(scores) == k and self.impact[unseen[open_]].sum() < scores[-1]):
                break
        return scores, found


def _search(counted: DataFrame, queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of each partition: ``query`` (its number), ``doc_id``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        if not asked:
            return
        tops = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        waiting: list[pa.RecordBatch] = []

        def search() -> None:
            table = pa.Table.from_batches(waiting)
            sizes, terms = np.asarray(table.column("size")), table.column("terms").combine_chunks()
            rows = np.repeat(np.arange(len(table)), np.asarray(terms.value_lengths()))
            block = Block(np.asarray(table.column("doc_id")), sizes, rows, np.asarray(terms.flatten()),
                          np.asarray(table.column("counts").combine_chunks().flatten(), np.int64), weights, n_docs, n_terms)
            for i, query in enumerate(asked):
                tops[i] = block.search(query, k, *tops[i])
            waiting.clear()

        held = 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= BLOCK_POSTINGS:
                search()
                held = 0
        if waiting:
            search()
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(asked)), [len(s) for s, _ in tops]),
            "doc_id": np.concatenate([f for _, f in tops]), "score": np.concatenate([s for s, _ in tops])})

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Scores
    weigh a term by its rarity and its count in the document against the document's
    length, in whole numbers.  Only scores above 0 count; ties go to the smaller
    ``doc_id``.  Rows of ``items`` with one ``item_id`` (null too) are one query.
    Documents without an id shape the statistics but are not returned; a repeated
    document is returned as often as it stands in ``docs``.
    """
    spark = docs.sparkSession
    terms = stored(_terms(items))
    passes = -(-(terms.agg(F.sum(F.octet_length("term") + 40)).first()[0] or 0) // QUERY_BYTES) or 1
    results = None
    for n in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).orderBy("item_id").toArrow()
        known = part.column("term").unique().to_pylist()
        number = {term: i for i, term in enumerate(known)}
        names = part.column("item_id").combine_chunks().dictionary_encode("encode")
        order = np.asarray(names.indices)
        ids = np.array([number[t] for t in part.column("term").to_pylist()], np.int64)
        queries = np.split(ids, np.flatnonzero(np.diff(order)) + 1) if len(ids) else []
        counted = stored(_counted(docs, spark.sparkContext.broadcast(number)))
        total = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        frequency = np.zeros(len(known), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
        found = _search(counted, spark.sparkContext.broadcast(queries), weights, total[0], total[1] or 0, k)
        named = spark.createDataFrame(
            [(i, v) for i, v in enumerate(names.dictionary.to_pylist())],
            f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = found.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.union(found)
    return results
