"""Statistics of first-year oil over the cohort of wells.

Quantiles are exact and distributed (``wellcast.functions.ranking``).  Box
statistics take two passes: grouped quantiles first, then whiskers and outlier
counts by joining each value to its group's fences (one row per group, so
Spark broadcasts that side once it has checked its size).  Scalars that a
later step needs (fences, regression coefficients) are read back to the driver
as a single bounded row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.ranking import exact_quantiles, global_row_rank
from wellcast.functions.stats import normal_quantile, student_t_two_sided
from wellcast.operators.profiling import unpivot_values
from wellcast.schema import COMPLETION_COLUMNS, TARGET

BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _small_rank(order: list[Column], partition: Sequence[str] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


def box_stats(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    extra_probs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Per group: n, min, max, quartiles, extra quantiles, fences, whiskers and outliers."""
    g = list(group_cols)
    probs = dict(BOX_PROBS)
    probs.update(extra_probs or {})
    vals = df.where(F.col(value).isNotNull())
    q = exact_quantiles(vals, value, probs, g)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *g,
        *[F.col(c) for c in ["n"] + list(probs)],
        iqr.alias("iqr"),
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )
    lo, hi, v = F.col("lower_fence"), F.col("upper_fence"), F.col(value)
    keys = g if g else ["_k"]
    if not g:
        vals = vals.withColumn("_k", F.lit(0))
        fences = fences.withColumn("_k", F.lit(0))
    # One fence row per group: the small side of this join.
    joined = vals.select(*keys, value).join(fences.select(*keys, "lower_fence", "upper_fence"), keys)
    tails = joined.groupBy(*keys).agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count(F.when((v < lo) | (v > hi), 1)).cast("long").alias("outliers"),
    )
    out = fences.join(tails, keys)
    return out.drop("_k") if not g else out


def available_features(cohort: DataFrame, cols: Sequence[str] = COMPLETION_COLUMNS) -> DataFrame:
    agg = cohort.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in cols]
    )
    per = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("non_null")) for c in cols]))
    return agg.select("_n", per.alias("f")).select(
        "f.feature",
        F.col("f.non_null").cast("long").alias("non_null"),
        (F.col("_n") - F.col("f.non_null")).cast("long").alias("nulls"),
        (F.col("f.non_null") > 0).alias("available"),
    )


def box_summary(cohort: DataFrame, cols: Sequence[str] = COMPLETION_COLUMNS) -> DataFrame:
    long = unpivot_values(cohort, cols, name="feature")
    stats = box_stats(long, "value", ["feature"], {"p5": 0.05, "p95": 0.95})
    return stats.select(
        "feature", F.col("n").cast("long"), "min", "p5", "q1", "median", "q3", "p95", "max", "iqr",
        "lower_fence", "upper_fence", "whisker_low", "whisker_high", "outliers",
    )


def target_ranking(cohort: DataFrame, by: str, min_wells: int = 30, k: int = 15) -> DataFrame:
    """The ``k`` values of ``by`` with the highest median first-year oil, from ``min_wells`` wells on."""
    groups = cohort.where(F.col(by).isNotNull())
    med = exact_quantiles(groups, TARGET, {"median_cum_oil_12mo": 0.5}, [by])
    counts = groups.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("median_cum_oil_12mo").desc(), F.col(by)]
    ranked = counts.where(F.col("n") >= min_wells).join(med.drop("n"), by).orderBy(*order).limit(k)
    return ranked.select(_small_rank(order).alias("rank"), by, "median_cum_oil_12mo", F.col("n").cast("long"))


def reservoir_ranking(cohort: DataFrame, min_wells: int = 30, k: int = 15) -> DataFrame:
    return target_ranking(cohort, "reservoir", min_wells, k)


def landing_zone_box(cohort: DataFrame, min_wells: int = 20) -> DataFrame:
    counts = cohort.groupBy("landing_zone").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_wells)
    kept = cohort.join(counts.select("landing_zone"), "landing_zone", "left_semi")
    stats = box_stats(kept, TARGET, ["landing_zone"])
    return stats.select(
        "landing_zone", F.col("n").cast("long"), "min", "q1", "median", "q3", "max",
        "whisker_low", "whisker_high", "outliers",
    )


def vintage_trend(cohort_years: DataFrame, first: int = 2005, last: int = 2024) -> DataFrame:
    years = cohort_years.select(F.explode("first_years").alias("year"), TARGET).where(
        F.col("year").between(first, last)
    )
    med = exact_quantiles(years, TARGET, {"median_cum_oil_12mo": 0.5}, ["year"])
    counts = years.groupBy("year").agg(F.count(F.lit(1)).alias("n_all"))
    return counts.join(med, "year", "left").select(
        F.col("year").cast("int"), "median_cum_oil_12mo", F.col("n_all").cast("long").alias("n")
    )


BIN_LABELS = ["Q1 (Low)", "Q2", "Q3", "Q4 (High)"]


def quantile_bins(cohort: DataFrame, x: str = "total_proppant") -> DataFrame:
    wells = cohort.where(F.col(x).isNotNull())
    edges_row = exact_quantiles(
        wells, x, {"e0": 0.0, "e1": 0.25, "e2": 0.5, "e3": 0.75, "e4": 1.0}
    ).collect()
    if not edges_row:
        raise ValueError(f"quantile_bins: no values of {x}")
    e = [edges_row[0][f"e{i}"] for i in range(5)]
    if len(set(e)) < 5:
        raise ValueError(f"quantile_bins: bin edges of {x} are not unique: {e}")
    v = F.col(x)
    label = (
        F.when((v >= e[0]) & (v <= e[1]), F.lit(BIN_LABELS[0]))
        .when((v > e[1]) & (v <= e[2]), F.lit(BIN_LABELS[1]))
        .when((v > e[2]) & (v <= e[3]), F.lit(BIN_LABELS[2]))
        .when((v > e[3]) & (v <= e[4]), F.lit(BIN_LABELS[3]))
    )
    binned = wells.select(label.alias("bin"), TARGET)
    stats = box_stats(binned, TARGET, ["bin"])
    return stats.select(
        "bin",
        F.lit(None).cast("double").alias("edge_low"),
        F.lit(None).cast("double").alias("edge_high"),
        F.col("n").cast("long"), "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high",
    ).withColumn("edge_low", _pick(F.col("bin"), e[0:4])).withColumn("edge_high", _pick(F.col("bin"), e[1:5]))


def _pick(label: Column, values: list[float]) -> Column:
    out = F.lit(None).cast("double")
    for name, val in zip(reversed(BIN_LABELS), reversed(values)):
        out = F.when(label == name, F.lit(float(val))).otherwise(out)
    return out


def histogram(cohort: DataFrame, bins: int = 80, value: str = TARGET) -> DataFrame:
    """Equal-width bins of the raw and log1p values; empty bins are kept."""
    series = cohort.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("series"), F.col(value).alias("v")),
                F.struct(F.lit("log").alias("series"), F.log1p(F.col(value)).alias("v")),
            )
        ).alias("s")
    ).select("s.series", "s.v").where(F.col("v").isNotNull())
    ranges = series.groupBy("series").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    ranges = ranges.select(
        "series",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = F.col("hi") - F.col("lo")
    b = F.floor((F.col("v") - F.col("lo")) / width * bins).cast("int")
    b = F.when(F.col("v") >= F.col("hi"), bins - 1).otherwise(F.least(b, F.lit(bins - 1)))
    counts = series.join(ranges, "series").groupBy("series", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("series", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["series", "bin"], "left")
    return out.select(
        "series",
        "bin",
        (F.col("lo") + F.col("bin") * width / bins).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * width / bins).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def qq_normal(cohort: DataFrame, value: str = TARGET) -> DataFrame:
    """Filliben positions of the sorted log1p values against normal quantiles."""
    y = cohort.select("well_id", F.log1p(F.col(value)).alias("ordered")).where(F.col("ordered").isNotNull())
    ranked = global_row_rank(y, ["ordered", "well_id"], rank_col="i")
    n = ranked.count()
    if n == 0:
        return ranked.select(
            F.col("i").cast("long"), F.lit(None).cast("double").alias("theoretical"), "ordered",
            *[F.lit(None).cast("double").alias(c) for c in ("slope", "intercept", "r")]
        )
    last = 0.5 ** (1.0 / n)
    i = F.col("i")
    m = (
        F.when(i == n, F.lit(last))
        .when(i == 1, F.lit(1.0 - last))
        .otherwise((i - 0.3175) / (n + 0.365))
    )
    points = ranked.select(i.cast("long").alias("i"), normal_quantile(m).alias("theoretical"), "ordered")
    fit = points.agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
        F.corr("ordered", "theoretical").alias("r"),
    ).collect()[0]
    return points.select(
        "i", "theoretical", "ordered",
        *[F.lit(fit[c]).cast("double").alias(c) for c in ("slope", "intercept", "r")],
    )


def skewness_report(cohort: DataFrame, value: str = TARGET) -> DataFrame:
    x = F.col(value)
    lx = F.log1p(x)

    def sample_skew(c: Column, n: Column) -> Column:
        m2 = F.var_pop(c)
        adj = F.sqrt(n * (n - 1)) / (n - 2)
        return F.when(n < 3, F.lit(None)).when(m2 == 0, F.lit(0.0)).otherwise(adj * F.skewness(c))

    vals = cohort.where(x.isNotNull())
    n = F.count(F.lit(1))
    agg = vals.agg(
        n.alias("n"),
        sample_skew(x, n.cast("double")).alias("raw_skew"),
        sample_skew(lx, n.cast("double")).alias("log_skew"),
    )
    return agg.select(
        F.col("n").cast("long"),
        F.col("raw_skew").cast("double"),
        F.col("log_skew").cast("double"),
        (F.abs("raw_skew") > 1).alias("raw_highly_skewed"),
        (F.abs("log_skew") < 0.5).alias("log_near_normal"),
    )


def iqr_outliers(cohort: DataFrame, value: str = TARGET) -> DataFrame:
    wells = cohort.where(F.col(value).isNotNull())
    q = exact_quantiles(wells, value, {"q1": 0.25, "q3": 0.75}).collect()
    n_cohort = cohort.count()
    if not q or q[0]["q1"] is None:
        return wells.limit(0).select("well_id", value, *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("side", "string"), ("lower_fence", "double"), ("upper_fence", "double"), ("n_outliers", "long"),
            ("outlier_pct", "double"))])
    q1, q3 = q[0]["q1"], q[0]["q3"]
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    v = F.col(value)
    out = wells.where((v < lo) | (v > hi))
    n_out = out.count()
    return out.select(
        "well_id",
        value,
        F.when(v < lo, F.lit("low")).otherwise(F.lit("high")).alias("side"),
        F.lit(float(lo)).alias("lower_fence"),
        F.lit(float(hi)).alias("upper_fence"),
        F.lit(n_out).cast("long").alias("n_outliers"),
        F.lit(100.0 * n_out / n_cohort if n_cohort else None).cast("double").alias("outlier_pct"),
    )


def _guarded_corr(a: str, b: str) -> Column:
    ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0)
    return F.when(ok, F.corr(a, b))


def complete_cases(cohort: DataFrame, cols: Sequence[str]) -> DataFrame:
    return cohort.dropna(subset=list(cols))


def target_correlation(cohort: DataFrame, cols: Sequence[str] = COMPLETION_COLUMNS) -> DataFrame:
    cc = complete_cases(cohort, list(cols) + [TARGET])
    agg = cc.agg(F.count(F.lit(1)).alias("_n"), *[_guarded_corr(c, TARGET).alias(c) for c in cols])
    per = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("r")) for c in cols]))
    long = agg.select("_n", per.alias("f")).select("_n", "f.feature", "f.r")
    return long.select(
        _small_rank([F.col("r").desc_nulls_last(), F.col("feature")]).alias("rank"),
        "feature",
        F.col("_n").cast("long").alias("n"),
        F.col("r").cast("double"),
    )


def correlation_matrix(
    cohort: DataFrame, cols: Sequence[str] = tuple(COMPLETION_COLUMNS) + (TARGET,), threshold: float = 0.85
) -> DataFrame:
    cols = list(cols)
    cc = complete_cases(cohort, cols)
    pairs = [(cols[j], cols[i]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    agg = cc.agg(*[_guarded_corr(a, b).alias(f"_r{k}") for k, (a, b) in enumerate(pairs)])
    per = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_r{k}").alias("r"))
                for k, (a, b) in enumerate(pairs)
            ]
        )
    )
    return agg.select(per.alias("p")).select(
        "p.column_a", "p.column_b", F.col("p.r").cast("double").alias("r"),
        F.coalesce(F.abs("p.r") > threshold, F.lit(False)).alias("high"),
    )


def top_wells(cohort: DataFrame, k: int = 10, value: str = TARGET) -> DataFrame:
    top = cohort.orderBy(F.col(value).desc_nulls_last(), F.col("well_id")).limit(k)
    return top.select(
        _small_rank([F.col(value).desc_nulls_last(), F.col("well_id")]).alias("rank"), "well_id", value
    )


def cohort_benchmarks(cohort: DataFrame, value: str = TARGET) -> DataFrame:
    vals = cohort.where(F.col(value).isNotNull())
    q = exact_quantiles(vals, value, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    moments = vals.agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.max(value).alias("max"))
    spark = cohort.sparkSession
    one = spark.range(1).select(F.lit(1).alias("_k"))
    out = (
        one.join(moments.withColumn("_k", F.lit(1)), "_k", "left")
        .join(q.drop("n").withColumn("_k", F.lit(1)), "_k", "left")
    )
    return out.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "p25", "p50", "p75", "p90", "max"
    )


def sample_rows(cohort: DataFrame, n: int = 3000, seed: int = 42, x: str = "total_proppant") -> DataFrame:
    """Up to ``n`` eligible wells drawn without replacement by a seeded hash order.

    The order key depends only on (seed, well_id), so the draw is the same for
    any partitioning or row order; the top ``n`` is a distributed top-k.
    """
    eligible = cohort.where(F.col(x).isNotNull())
    key = F.xxhash64(F.lit(int(seed)), F.col("well_id"))
    return eligible.orderBy(key, F.col("well_id")).limit(n).select("well_id", TARGET, x)


def _x_filter(df: DataFrame, x: str) -> DataFrame:
    out = df.where(F.col(x).isNotNull() & F.col(TARGET).isNotNull())
    if x == "lateral_length":
        out = out.where(F.col(x).between(1000, 25000))
    return out


def linear_trend(cohort: DataFrame, x: str = "total_proppant", steps: int = 100) -> DataFrame:
    wells = _x_filter(cohort, x)
    fit = wells.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(TARGET, x).alias("slope"),
        F.regr_intercept(TARGET, x).alias("intercept"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    ).collect()[0]
    n, lo, hi = int(fit["n"]), fit["lo"], fit["hi"]
    slope, intercept = fit["slope"], fit["intercept"]
    if n < 2 or lo is None or lo == hi:
        slope = intercept = None
    spark = cohort.sparkSession
    s = F.col("id")
    xv = (F.lit(lo).cast("double") + s * (F.lit(hi).cast("double") - F.lit(lo).cast("double")) / (steps - 1))
    grid = spark.range(steps).select(s.cast("int").alias("step"), xv.alias("x"))
    return grid.select(
        "step",
        "x",
        (F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col("x")).alias("y_hat"),
        F.lit(slope).cast("double").alias("slope"),
        F.lit(intercept).cast("double").alias("intercept"),
        F.lit(n).cast("long").alias("n"),
    )


def pearson_test(cohort: DataFrame, x: str = "lateral_length") -> DataFrame:
    wells = _x_filter(cohort, x)
    row = wells.agg(F.count(F.lit(1)).alias("n"), _guarded_corr(x, TARGET).alias("r")).collect()[0]
    n, r = int(row["n"]), row["r"]
    t = p = None
    if n < 3 or r is None or (isinstance(r, float) and math.isnan(r)):
        r = None
    elif abs(r) >= 1.0:
        t, p = None, 0.0
    else:
        t = r * math.sqrt((n - 2) / (1.0 - r * r))
        p = student_t_two_sided(t, n - 2)
    spark = cohort.sparkSession
    return spark.range(1).select(
        F.lit(n).cast("long").alias("n"),
        F.lit(r).cast("double").alias("r"),
        F.lit(t).cast("double").alias("t"),
        F.lit(p).cast("double").alias("p"),
    )
