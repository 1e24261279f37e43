"""Distributed exact quantiles and global ranks against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wellcast.functions.ranking import approx_quantiles, bracketed_values, exact_quantiles, global_row_rank


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_grouped_quantiles_match_numpy(spark, parts):
    rng = np.random.default_rng(7)
    groups = {"a": rng.normal(size=301), "b": rng.integers(0, 5, size=200).astype(float),
              "hot": np.concatenate([np.zeros(500), rng.normal(size=7)]), "one": np.array([3.5])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    probs = {"p0": 0.0, "p05": 0.05, "q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99, "p1": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], num_partitions=parts).collect()}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vs, p)), rel=1e-12, abs=1e-12)


def test_global_quantile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    r = exact_quantiles(df, "v", {"cap": 0.99}).collect()[0]
    assert r["cap"] == pytest.approx(9.82)


def test_empty_input_gives_null_quantiles(spark):
    df = spark.createDataFrame([(None,)], "v double")
    rows = exact_quantiles(df, "v", {"m": 0.5}).collect()
    assert all(r["m"] is None for r in rows)
    grouped = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(grouped, "v", {"m": 0.5}, ["g"]).count() == 0


def test_global_rank_is_a_permutation_in_order(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, size=1000)
    df = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(vals)], "id long, v double")
    ranked = global_row_rank(df.repartition(5), ["v", "id"], num_partitions=6).orderBy("_rank").collect()
    assert [r["_rank"] for r in ranked] == list(range(1, 1001))
    expected = sorted(zip(vals.tolist(), range(1000)))
    assert [(r["v"], r["id"]) for r in ranked] == [(float(v), i) for v, i in expected]


def test_approx_quantiles_within_rank_error(spark):
    vals = np.arange(10000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, "v", {"m": 0.5}).collect()[0]
    assert abs(r["m"] - 4999.5) <= 0.01 * 10000
    assert r["n"] == 10000


def test_large_groups_sort_only_values_near_the_wanted_ranks(spark):
    rng = np.random.default_rng(11)
    groups = {"spread": rng.lognormal(size=40_000), "heaped": np.repeat(rng.normal(size=40), 1_000),
              "small": rng.normal(size=200)}
    df = spark.createDataFrame(
        pd.DataFrame([(g, v) for g, vs in groups.items() for v in vs], columns=["g", "v"])).repartition(7)
    probs = {"p0": 0.0, "q1": 0.25, "near": 0.2505, "med": 0.5, "p99": 0.99, "p1": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vs, p)), rel=1e-12)
    spread = df.where("g = 'spread'")
    assert exact_quantiles(spread, "v", {"m": 0.5}).first()["m"] == pytest.approx(np.median(groups["spread"]), rel=1e-12)
    assert bracketed_values(spread, "v", [0.5]).distinct().count() < 40_000 * 0.005
    assert bracketed_values(df, "v", [0.5], ["g"]).where("g = 'small'").distinct().count() == 200


def test_approx_quantiles_of_small_groups_are_exact(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0), (None, 9.0), (None, 10.0)], "g string, v double")
    got = {r["g"]: (r["n"], r["m"]) for r in approx_quantiles(df, "v", {"m": 0.5}, ["g"]).collect()}
    assert got == {"a": (2, 1.5), None: (3, 9.0)}
