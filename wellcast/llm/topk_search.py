"""Exact top-k inner products with block bounds.

Vectors are cut into blocks of neighbouring ids, many to a range, that keep their vectors
together (a forward index) with the largest and smallest value of every component.
These give a query's best possible score in a block.  Each task takes one tile of
queries through one range: it visits the blocks from the best bound down and stops for
a query once the bound falls below its k-th score so far.  What a task sends on is k
rows a query, and the ranges' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored

BLOCK, RANGE, TILE = 256, 8192, 2048
#: Doubles hold every integer up to this exactly.
_EXACT = float(1 << 53)


def _product(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products: by fast doubles where they are exact, else by 64-bit integers."""
    most = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if most < _EXACT:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _search(k: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
        if left.empty or right.empty:
            return none
        right = right.sort_values("vec_id")
        queries, vectors = np.stack(left["values"].to_numpy()), np.stack(right["values"].to_numpy())
        own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if not vectors.shape[1]:
            queries, vectors = np.zeros((len(own), 1), np.int64), np.zeros((len(ids), 1), np.int64)
        firsts = np.arange(0, len(ids), BLOCK)
        high, low = (f.reduceat(vectors, firsts, axis=0).astype(float) for f in (np.maximum, np.minimum))
        # One part in 2**40 more than the sum covers its rounding.
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        bounds += np.abs(bounds) * 2.0**-40 + 1
        order = np.argsort(-bounds, axis=1, kind="stable")
        best = np.full((len(own), k), np.iinfo(np.int64).min)
        names = np.full((len(own), k), np.iinfo(np.int64).max)
        for turn in range(len(firsts)):
            block = order[:, turn]
            open_ = bounds[np.arange(len(own)), block] >= best[:, -1]
            if not open_.any():
                break
            for b in np.unique(block[open_]):
                rows = np.flatnonzero(open_ & (block == b))
                place = slice(firsts[b], firsts[b] + BLOCK)
                scores = _product(queries[rows], vectors[place])
                others = np.broadcast_to(ids[place], scores.shape)
                real = others != own[rows, None]
                scores = np.concatenate((best[rows], np.where(real, scores, np.iinfo(np.int64).min)), axis=1)
                others = np.concatenate((names[rows], np.where(real, others, np.iinfo(np.int64).max)), axis=1)
                top = np.lexsort((others, ~scores), axis=1)[:, :k]
                best[rows] = np.take_along_axis(scores, top, axis=1)
                names[rows] = np.take_along_axis(others, top, axis=1)
        found = names != np.iinfo(np.int64).max
        return pd.DataFrame({
            "query_id": np.repeat(own, found.sum(axis=1)), "vec_id": names[found], "score": best[found]})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has a unique ``vec_id`` (long) and ``values`` (array of long); scores
    must fit a long.  Ties go to the smaller ``vec_id``.  Vectors are compared with
    those of equal length; null vectors and vectors with a null take no part.
    """
    whole = stored(vectors.where("values is not null and not exists(values, x -> x is null)").select(
        F.col("vec_id").cast("long").alias("vec_id"), "values", F.size("values").alias("length"),
        is_query.alias("is_query")))
    counts = whole.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    ranges, tiles = -(-counts.n // RANGE) or 1, -(-counts.q // TILE) or 1

    def deal(key: Column, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = whole.where("is_query").withColumn("tile", deal(F.col("vec_id"), tiles)).withColumn("range", every(ranges))
    others = whole.withColumn("range", deal(F.floor(F.col("vec_id") / BLOCK), ranges)).withColumn("tile", every(tiles))
    keys = ["tile", "range", "length"]
    found = queries.select(*keys, "vec_id", "values").groupBy(*keys).cogroup(
        others.select(*keys, "vec_id", "values").groupBy(*keys)).applyInPandas(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
