"""Data-quality profiles of a table: sizes, nulls, duplicates, distributions.

Per-column profiles are computed by one wide aggregate over the table (one
scan, partial aggregation on every partition) and then unpivoted into one row
per column, so the cost does not grow with the number of output rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.ranking import approx_quantiles, exact_quantiles, global_row_rank
from wellcast.functions.text import is_missing


def _rank(order: list[Column]) -> Column:
    # Ranking a small per-column result (one row per column of the table).
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def dataset_overview(df: DataFrame, key: str, date_col: str, approx: bool = False) -> DataFrame:
    distinct = F.approx_count_distinct(key, 0.01) if approx else F.count_distinct(key)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        distinct.cast("long").alias("n_wells"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def _type_name(dt) -> str:
    return dt.simpleString()


def null_profile(df: DataFrame) -> DataFrame:
    """Type, non-null count and missing share per column (NaN counts as missing)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        miss = is_missing(f.name) if _type_name(f.dataType) in ("double", "float") else F.col(f.name).isNull()
        aggs.append(F.count(F.when(miss, 1)).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(_type_name(f.dataType)).alias("data_type"),
                    F.col(f"_m{i}").alias("missing"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    long = wide.select("_rows", per_col.alias("c")).select("_rows", "c.*")
    total = F.sum("missing").over(Window.partitionBy(F.lit(0)))
    out = long.select(
        _rank([F.col("missing").desc(), F.col("column_name")]).alias("rank"),
        "column_name",
        "data_type",
        (F.col("_rows") - F.col("missing")).cast("long").alias("non_null"),
        F.bround(F.try_divide(F.col("missing") * 100.0, F.col("_rows")), 1).alias("null_pct"),
        total.cast("long").alias("total_missing"),
    )
    return out


def top_missing_columns(profile: DataFrame, k: int = 20, marker_pct: float = 50.0) -> DataFrame:
    kept = profile.where(F.col("null_pct") > 0).orderBy("rank").limit(k)
    return kept.select(
        _rank([F.col("rank")]).alias("rank"),
        "column_name",
        "null_pct",
        (F.col("null_pct") > marker_pct).alias("above_half"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows repeating an earlier identical row (null equals null, NaN equals NaN).

    Copies are counted before the shuffle, so a row repeated very often meets itself
    as one row of each partition.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    total = copies.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("duplicate_rows"),
    )
    return total.select(
        "n_rows", "duplicate_rows",
        F.try_divide(F.col("duplicate_rows") * 100.0, F.col("n_rows")).alias("duplicate_pct"),
    )


def unpivot_values(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Long form (name, value) of the listed numeric columns, nulls kept out."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_u")
    ).select("_u.*")
    return long.where(F.col("value").isNotNull())


def describe_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """n, mean, sample std, min, quartiles and max per column (exact or sketch quartiles)."""
    long = unpivot_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    if approx:
        q = approx_quantiles(long, "value", probs, ["column_name"]).drop("n")
    else:
        q = exact_quantiles(long, "value", probs, ["column_name"]).drop("n")
    names = F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name")
    spark = df.sparkSession
    all_cols = spark.range(1).select(names)
    out = all_cols.join(moments, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def negative_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c) < 0, 1)).alias(f"_n_{c}") for c in cols],
    )
    per = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("negatives")) for c in cols])
    )
    return wide.select("_rows", per.alias("c")).select(
        "c.column_name",
        F.col("c.negatives").cast("long").alias("negatives"),
        F.try_divide(F.col("c.negatives") * 100.0, F.col("_rows")).alias("negative_pct"),
    )


def days_audit(rows: DataFrame, days: str = "days") -> DataFrame:
    d = F.col(days)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(d == 0, 1)).alias("zero_days"),
        F.count(F.when(d.isNull(), 1)).alias("null_days"),
        F.count(F.when(d <= 0, 1)).alias("_nonpos"),
    )
    return agg.select(
        F.col("n_rows").cast("long"),
        F.col("zero_days").cast("long"),
        F.col("null_days").cast("long"),
        (F.col("_nonpos") + F.col("null_days")).cast("long").alias("invalid_days"),
        F.when(F.col("n_rows") > 0, F.col("zero_days") * 100.0 / F.col("n_rows")).alias("zero_pct"),
    )


def categorical_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values and missing share per text column.

    Distinct counts come from one shuffle of (column, value) pairs that are
    de-duplicated map-side, instead of one exact distinct aggregate per column.
    """
    nulls = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
    )
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in cols])).alias("p")
    ).select("p.k", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("d"))
    null_long = nulls.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("m")) for c in cols])).alias("p"),
    ).select("_rows", "p.k", "p.m")
    joined = null_long.join(distinct, "k", "left")
    return joined.select(
        _rank([F.coalesce(F.col("d"), F.lit(0)).desc(), F.col("k")]).alias("rank"),
        F.col("k").alias("column_name"),
        F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("distinct_values"),
        F.try_divide(F.col("m") * 100.0, F.col("_rows")).alias("missing_pct"),
    )


def value_counts(df: DataFrame, col: str, k: int | None = 15, include_null: bool = False) -> DataFrame:
    rows = df if include_null else df.where(F.col(col).isNotNull())
    counts = rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    if k is None:
        keyed = counts.withColumns({"_fewer": -F.col("n"), "_none": F.col("value").isNull()})
        ranked = global_row_rank(keyed, ["_fewer", "_none", "value"], "rank")
        return ranked.select(F.col("rank").cast("int"), "value", F.col("n").cast("long"))
    most = counts.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).limit(k)
    return most.select(
        _rank([F.col("n").desc(), F.col("value").asc_nulls_last()]).alias("rank"),
        "value",
        F.col("n").cast("long").alias("n"),
    )


def preview_rows(df: DataFrame, condition: Column, n: int = 5, key: str = "well_id") -> DataFrame:
    order = [
        F.col(key).asc(),
        F.col("production_date").asc_nulls_last(),
        F.col("month_no").asc_nulls_last(),
        F.col("reported_at").asc(),
    ]
    return df.where(condition).orderBy(*order).limit(n)


def decline_curve(rows: DataFrame, lo: float = 1, hi: float = 36, approx: bool = False) -> DataFrame:
    """Mean, median and quartiles of monthly oil per producing month."""
    kept = rows.where((F.col("month_no") >= lo) & (F.col("month_no") <= hi))
    moments = kept.groupBy("month_no").agg(F.count(F.lit(1)).alias("n"), F.avg("oil").alias("mean"))
    probs = {"median": 0.5, "p25": 0.25, "p75": 0.75}
    if approx:
        q = approx_quantiles(kept, "oil", probs, ["month_no"]).drop("n")
    else:
        q = exact_quantiles(kept, "oil", probs, ["month_no"]).drop("n")
    return moments.join(q, "month_no", "left").select(
        "month_no", F.col("n").cast("long"), "mean", "median", "p25", "p75"
    )


def restatement_audit(panel: DataFrame) -> DataFrame:
    """Well-months reported more than once: report count and first versus latest oil.

    The first report is the earliest ``reported_at`` (ties: smaller oil), the
    latest the most recent (ties: larger oil).  Rows without a production date
    are left out.  One aggregate per (well, month) with map-side combining, so
    a well with very many reports does not gather its rows in one place.
    """
    rows = panel.where(F.col("production_date").isNotNull())
    t, oil = F.col("reported_at"), F.col("oil")
    agg = rows.groupBy("well_id", "production_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(oil).alias("distinct_oil"),
        F.min(F.struct(t.alias("t"), oil.alias("v")))["v"].alias("first_oil"),
        F.max(F.struct(t.alias("t"), oil.alias("v")))["v"].alias("latest_oil"),
        F.min(t).alias("first_reported_at"),
        F.max(t).alias("latest_reported_at"),
    )
    return agg.where(F.col("reports") > 1).select(
        "well_id", "production_date", F.col("reports").cast("long"), F.col("distinct_oil").cast("long"),
        "first_oil", "latest_oil", (F.col("latest_oil") - F.col("first_oil")).alias("oil_change"),
        "first_reported_at", "latest_reported_at",
    )
