"""Per-well tables: the month pivot, engineered features and the exploration cohort.

Each table comes from a single ``groupBy(well_id)`` over the cleaned rows:
the twelve-month pivot cells, the first known static attributes, the vintage
year and the longest history are all aggregates of one shuffle.  Ordered
"first" values are ``min`` over a struct whose leading fields give the order,
which is deterministic whatever the partitioning.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcast.operators.cleaning import exploration_rows, fill_landing_zone
from wellcast.schema import COMPLETION_COLUMNS, STATIC_COLUMNS, TARGET, WELL_FEATURE_COLUMNS

MONTHS = list(range(1, 13))
WIDE_COLUMNS = (
    ["well_id"]
    + [f"oil_month_{m}" for m in MONTHS]
    + [f"gas_month_{m}" for m in MONTHS]
    + ["oil_per_perf_ft_m1"]
)


def _cell(value: str, month: int) -> Column:
    """Value of ``value`` in month ``month``: earliest report first, then the smaller value."""
    v = F.col(value)
    hit = (F.col("month_no") == float(month)) & v.isNotNull()
    return F.min(F.when(hit, F.struct(F.col("reported_at").alias("t"), v.alias("v"))))["v"]


def first_known(value: str) -> Column:
    """First non-null value in (month_no, reported_at, value) order; null months sort last."""
    v = F.col(value)
    key = F.struct(
        F.col("month_no").isNull().alias("a"),
        F.col("month_no").alias("m"),
        F.col("reported_at").alias("t"),
        v.alias("v"),
    )
    return F.min(F.when(v.isNotNull(), key))["v"]


def well_aggregate(clean: DataFrame, min_months: int = 12, below: int | None = None) -> DataFrame:
    """One row per well of the cleaned panel with a long enough history, and one ``below`` a limit if given.

    Columns: the wide month cells, the nine statics, vintage_year and the
    largest month number.  Wells whose longest month is below ``min_months``
    or without any oil or gas cell are dropped.
    """
    aggs = [F.max("month_no").alias("_max_month")]
    aggs += [_cell("oil", m).alias(f"oil_month_{m}") for m in MONTHS]
    aggs += [_cell("gas", m).alias(f"gas_month_{m}") for m in MONTHS]
    aggs.append(_cell("oil_per_perf_ft", 1).alias("oil_per_perf_ft_m1"))
    aggs += [first_known(c).alias(c) for c in STATIC_COLUMNS]
    aggs.append(
        F.year(F.min(F.when(F.col("month_no") == 1.0, F.col("production_date")))).alias("vintage_year")
    )
    wells = clean.groupBy("well_id").agg(*aggs).where(F.col("_max_month") >= min_months)
    if below is not None:
        wells = wells.where(F.col("_max_month") < below)
    any_cell = F.lit(False)
    for m in MONTHS:
        any_cell = any_cell | F.col(f"oil_month_{m}").isNotNull() | F.col(f"gas_month_{m}").isNotNull()
    return wells.where(any_cell).drop("_max_month")


def monthly_wide(wells: DataFrame) -> DataFrame:
    return wells.select(*WIDE_COLUMNS)


def _sum_non_null(cols: list[str]) -> Column:
    """Sum skipping nulls; null when every value is null."""
    total = F.lit(0.0)
    any_value = F.lit(False)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
        any_value = any_value | F.col(c).isNotNull()
    return F.when(any_value, total)


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def engineer_features(wells: DataFrame) -> DataFrame:
    """First-year features of each well from its month cells."""
    oil = [f"oil_month_{m}" for m in MONTHS]
    gas = [f"gas_month_{m}" for m in MONTHS]
    m1, m6 = F.col("oil_month_1"), F.col("oil_month_6")
    cum12 = _sum_non_null(oil)
    gas12 = _sum_non_null(gas)
    decline = F.when(m1.isNotNull() & (m1 != 0) & m6.isNotNull(), _clip((m1 - m6) / m1, -1.0, 1.0))
    gor = F.when(
        gas12.isNotNull() & cum12.isNotNull() & (cum12 != 0), _clip(gas12 / cum12, 0.0, 50000.0)
    )
    return wells.select(
        "well_id",
        "oil_month_1",
        "oil_month_2",
        "oil_month_3",
        _sum_non_null(oil[:3]).alias("cum_oil_3mo"),
        _sum_non_null(oil[:6]).alias("cum_oil_6mo"),
        cum12.alias("cum_oil_12mo"),
        F.greatest(*[F.col(c) for c in oil]).alias("peak_monthly_oil"),
        decline.alias("decline_rate_m1_to_m6"),
        gor.alias("avg_gor_12mo"),
        "oil_per_perf_ft_m1",
        *STATIC_COLUMNS,
        F.col("vintage_year").cast("int").alias("vintage_year"),
    ).select(*WELL_FEATURE_COLUMNS)


def continue_months(wells: DataFrame, known: int = 12, keep: float = 0.85) -> DataFrame:
    """Months after a well's last reported one, each estimated as ``keep`` times the month before.

    Only the first ``known`` months are read; gaps between reported months stay.
    """
    cells = {}
    for kind in ("oil", "gas"):
        reported = [F.when(F.col(f"{kind}_month_{m}").isNotNull(), F.struct(F.lit(m).alias("m"), F.col(f"{kind}_month_{m}").alias("v")))
                    for m in MONTHS[:known]]
        last = F.greatest(*reported)
        for m in MONTHS:
            estimate = F.when(last["m"] < m, last["v"] * F.pow(F.lit(keep), m - last["m"]))
            cells[f"{kind}_month_{m}"] = F.coalesce(estimate, F.col(f"{kind}_month_{m}")) if m <= known else estimate
    return wells.withColumns(cells)


def well_features(clean: DataFrame, min_months: int = 12) -> DataFrame:
    """The per-well feature table, before imputation, encoding and scaling."""
    return engineer_features(well_aggregate(clean, min_months))


# ---------------------------------------------------------------------------
# The exploration's cohort
# ---------------------------------------------------------------------------

COHORT_STATICS = COMPLETION_COLUMNS + ["reservoir", "landing_zone", "production_type", "well_status"]
COHORT_COLUMNS = ["well_id", "cum_oil_12mo"] + COHORT_STATICS


def cohort_with_years(panel: DataFrame, min_rows: int = 12, statics: list[str] = COHORT_STATICS) -> DataFrame:
    """Cohort wells with their first-year oil, ``statics`` and first production years.

    Kept rows follow the exploration's rules; a well qualifies with at least
    ``min_rows`` rows in months 1-12 (repeats counted).  ``first_years`` holds
    the distinct calendar years of its month-1 rows (at most one per year).
    """
    kept = fill_landing_zone(exploration_rows(panel))
    first_year = (F.col("month_no") >= 1) & (F.col("month_no") <= 12)
    agg = kept.groupBy("well_id").agg(
        F.count(F.when(first_year, 1)).alias("_n_first_year"),
        F.sum(F.when(first_year, F.col("oil"))).alias("cum_oil_12mo"),
        *[first_known(c).alias(c) for c in statics],
        F.array_sort(
            F.collect_set(F.when(F.col("month_no") == 1.0, F.year("production_date")))
        ).alias("first_years"),
    )
    return agg.where(F.col("_n_first_year") >= min_rows).drop("_n_first_year")


def first_year_cohort(panel: DataFrame, min_rows: int = 12) -> DataFrame:
    return cohort_with_years(panel, min_rows).select(*COHORT_COLUMNS)


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Wells that are new, removed or changed between two tables of well features.

    Numbers within a relative 1e-9 are equal, and so are nulls.
    """
    def differs(c: str) -> Column:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        same = a.eqNullSafe(b)
        if isinstance(before.schema[c].dataType, T.DoubleType):
            same = same | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return ~same

    different = [differs(c) for c in before.columns if c != "well_id"]
    change = (
        F.when(F.col("b.well_id").isNull(), "new").when(F.col("a.well_id").isNull(), "removed")
        .when(reduce(or_, different), "changed"))
    both = before.alias("b").join(after.alias("a"), F.col("a.well_id") == F.col("b.well_id"), "full")
    return both.select(
        F.coalesce("a.well_id", "b.well_id").alias("well_id"), change.alias("change"),
        F.col(f"b.{TARGET}").alias(f"{TARGET}_before"), F.col(f"a.{TARGET}").alias(f"{TARGET}_after"),
    ).where(F.col("change").isNotNull())
