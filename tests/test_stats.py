"""Inverse normal, Student's t tail and the cohort statistics' formulas."""

from __future__ import annotations

import math
import statistics

import pytest

from tests.helpers import panel, well_months
from wellcast.functions.stats import normal_quantile, regularized_beta, student_t_two_sided
from wellcast.functions.text import company_name
from wellcast.operators import cohort_stats, features


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.075, 0.3, 0.5, 0.6, 0.925, 0.97575, 0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_student_t_tail_known_values():
    # Two-sided tails of Student's t: t = 2.228 at 10 df and t = 1.96 with many df.
    assert student_t_two_sided(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert student_t_two_sided(1.959963984540, 1e7) == pytest.approx(0.05, abs=1e-6)
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert regularized_beta(0.5, 2.0, 2.0) == pytest.approx(0.5)


def _cohort(spark, values):
    rows = []
    for i, v in enumerate(values):
        rows += well_months(f"W{i:03d}", 12, oil=lambda m, v=v: v / 12.0)
    from wellcast.operators.features import first_year_cohort
    return first_year_cohort(panel(spark, rows))


def test_skewness_example(spark):
    r = cohort_stats.skewness_report(_cohort(spark, [1.0, 2.0, 4.0, 10.0])).collect()[0]
    assert r["raw_skew"] == pytest.approx(1.469335, abs=1e-6)
    assert r["raw_highly_skewed"] is True


def test_constant_target_has_zero_skew(spark):
    r = cohort_stats.skewness_report(_cohort(spark, [5.0, 5.0, 5.0])).collect()[0]
    assert r["raw_skew"] == 0.0


def test_histogram_counts_sum_and_last_bin_holds_max(spark):
    h = cohort_stats.histogram(_cohort(spark, [1.0, 2.0, 3.0, 10.0]), bins=4).collect()
    raw = sorted((r for r in h if r["series"] == "raw"), key=lambda r: r["bin"])
    assert [r["n"] for r in raw] == [3, 0, 0, 1]
    assert sum(r["n"] for r in h if r["series"] == "log") == 4


def test_histogram_widens_a_constant_series(spark):
    h = cohort_stats.histogram(_cohort(spark, [7.0, 7.0]), bins=2).collect()
    raw = sorted((r for r in h if r["series"] == "raw"), key=lambda r: r["bin"])
    assert raw[0]["bin_low"] == pytest.approx(6.5) and raw[1]["bin_high"] == pytest.approx(7.5)
    assert sum(r["n"] for r in raw) == 2


def test_qq_positions_and_fit(spark):
    values = [10.0, 20.0, 30.0, 40.0, 50.0]
    q = sorted(cohort_stats.qq_normal(_cohort(spark, values)).collect(), key=lambda r: r["i"])
    n = len(values)
    last = 0.5 ** (1 / n)
    m = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    nd = statistics.NormalDist()
    assert [r["theoretical"] for r in q] == pytest.approx([nd.inv_cdf(x) for x in m])
    assert [r["ordered"] for r in q] == pytest.approx([math.log1p(v) for v in values])
    assert q[0]["r"] > 0.9


def test_pearson_test_p_value(spark):
    values = [float(v) for v in [10, 14, 9, 20, 25, 21, 30, 28]]
    rows = []
    for i, v in enumerate(values):
        rows += well_months(f"W{i}", 12, oil=lambda m, v=v: v, lateral_length=5000.0 + 500 * i)
    from wellcast.operators.features import first_year_cohort
    r = cohort_stats.pearson_test(first_year_cohort(panel(spark, rows))).collect()[0]
    xs = [5000.0 + 500 * i for i in range(8)]
    ys = [12 * v for v in values]
    rr = statistics.correlation(xs, ys)
    t = rr * math.sqrt(6 / (1 - rr * rr))
    assert r["r"] == pytest.approx(rr) and r["t"] == pytest.approx(t)
    assert 0 < r["p"] < 0.05


def test_quantile_bins_fail_on_repeated_edges(spark):
    with pytest.raises(ValueError):
        cohort_stats.quantile_bins(_cohort(spark, [1.0, 2.0, 3.0])).collect()


def test_no_outliers_in_an_empty_cohort(spark):
    none = cohort_stats.iqr_outliers(spark.createDataFrame([], "well_id string, cum_oil_12mo double"))
    assert none.collect() == [] and len(none.columns) == 7


def test_operator_ranking_ignores_spelling(spark):
    # Invented company names in three spellings of one and one of another.
    names = {"W1": "Acme Oil, LLC ", "W2": "ACME OIL  LLC", "W3": "acme oil llc", "W4": "Birch"}
    rows = [r for well, name in names.items() for r in well_months(well, 12, operator=name)]
    named = panel(spark, rows).withColumn("operator", company_name("operator"))
    wells = features.cohort_with_years(named, statics=["operator"])
    ranked = cohort_stats.target_ranking(wells, "operator", min_wells=1).collect()
    assert [(r["rank"], r["operator"], r["n"]) for r in ranked] == [(1, "ACME OIL LLC", 3), (2, "BIRCH", 1)]
