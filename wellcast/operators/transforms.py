"""Fitted preparation of the per-well table: medians, label codes, scaling.

The fitted state is data: a table of ``(column, kind, label, value)`` rows
with kinds ``median``, ``code``, ``mean`` and ``scale``.  Fitting takes one
distributed median pass, one distinct pass over the four categoricals and one
moments aggregate.  Applying the state is a projection plus one join per
categorical against its vocabulary (a small table that Spark broadcasts after
checking its size).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.ranking import exact_quantiles
from wellcast.functions.text import norm
from wellcast.operators.profiling import unpivot_values
from wellcast.schema import CATEGORICAL_FEATURES, IMPUTED_COLUMNS, NUMERIC_FEATURES, TARGET, UNKNOWN

ML_READY_COLUMNS = [
    "well_id",
    "oil_month_1",
    "oil_month_2",
    "oil_month_3",
    "cum_oil_3mo",
    "cum_oil_6mo",
    "cum_oil_12mo",
    "peak_monthly_oil",
    "decline_rate_m1_to_m6",
    "avg_gor_12mo",
    "oil_per_perf_ft_m1",
    "total_proppant",
    "total_fluid",
    "perf_interval",
    "lateral_length",
    "reservoir",
    "landing_zone",
    "production_type",
    "well_status",
    "operator",
    "vintage_year",
]


class UnseenLabelError(ValueError):
    """A label is missing from a stored vocabulary that has no UNKNOWN entry."""


def _as_double(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in IMPUTED_COLUMNS else F.col(c) for c in df.columns]
    )


def compute_medians(df: DataFrame, cols: list[str] = IMPUTED_COLUMNS) -> dict[str, float | None]:
    """Exact median of every listed column (null when a column has no values)."""
    long = unpivot_values(df, cols, name="column")
    rows = exact_quantiles(long, "value", {"median": 0.5}, ["column"]).collect()
    found = {r["column"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    out = []
    for c in df.columns:
        if c in medians and medians[c] is not None:
            out.append(F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))).alias(c))
        elif c in medians:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_categoricals(df: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    return df.select(
        *[norm(F.coalesce(F.col(c), F.lit(UNKNOWN))).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def fit_vocabularies(df: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(column, label, code): codes are 0-based positions in code-point order."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in cols])).alias("p")
    ).select("p.column", "p.label").distinct()
    w = Window.partitionBy("column").orderBy("label")
    return pairs.select("column", "label", (F.row_number().over(w) - 1).cast("int").alias("code"))


def compute_moments(df: DataFrame, cols: list[str] = NUMERIC_FEATURES) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).collect()[0]
    out = {}
    for c in cols:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        scale = None if sd is None else (1.0 if sd == 0 else float(sd))
        out[c] = (mean, scale)
    return out


@dataclass
class PreparationState:
    medians: dict[str, float | None]
    vocabularies: DataFrame
    moments: dict[str, tuple[float | None, float | None]]

    def to_table(self) -> DataFrame:
        spark = self.vocabularies.sparkSession
        rows = [(c, "median", None, v) for c, v in self.medians.items() if c in IMPUTED_COLUMNS]
        for c, (mean, scale) in self.moments.items():
            rows.append((c, "mean", None, mean))
            rows.append((c, "scale", None, scale))
        scalars = spark.createDataFrame(rows, "column string, kind string, label string, value double")
        codes = self.vocabularies.select(
            "column", F.lit("code").alias("kind"), "label", F.col("code").cast("double").alias("value")
        )
        return codes.unionByName(scalars)

    @staticmethod
    def from_table(state: DataFrame) -> "PreparationState":
        scalars = state.where(F.col("kind") != "code").collect()
        medians = {r["column"]: r["value"] for r in scalars if r["kind"] == "median"}
        means = {r["column"]: r["value"] for r in scalars if r["kind"] == "mean"}
        scales = {r["column"]: r["value"] for r in scalars if r["kind"] == "scale"}
        vocab = state.where(F.col("kind") == "code").select(
            "column", "label", F.col("value").cast("int").alias("code")
        )
        moments = {c: (means.get(c), scales.get(c)) for c in NUMERIC_FEATURES}
        return PreparationState(medians, vocab, moments)


def fit_state(features: DataFrame) -> PreparationState:
    """Fit medians, vocabularies and scaling statistics on a per-well feature table."""
    base = _as_double(features)
    medians = compute_medians(base)
    imputed = fill_categoricals(impute(base, medians))
    vocab = fit_vocabularies(imputed)
    moments = compute_moments(imputed)
    return PreparationState(medians, vocab, moments)


def encode_labels(df: DataFrame, vocab: DataFrame, cols: list[str], fallback: dict[str, int]) -> DataFrame:
    """Replace each label column by its code, or by ``fallback[column]`` when absent."""
    out = df
    for c in cols:
        v = vocab.where(F.col("column") == c).select(F.col("label").alias(f"_l_{c}"), F.col("code").alias(f"_c_{c}"))
        joined = out.join(v, F.col(c) == F.col(f"_l_{c}"), "left")
        out = joined.withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(fallback.get(c, 0))).cast("int")).drop(
            f"_l_{c}", f"_c_{c}"
        )
    return out


def unknown_codes(vocab: DataFrame) -> dict[str, int]:
    return {
        r["column"]: int(r["code"])
        for r in vocab.where(F.col("label") == UNKNOWN).select("column", "code").collect()
    }


def encode(df: DataFrame, vocab: DataFrame, unseen: str = "error", cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Replace each label by its code; unseen labels take UNKNOWN's code.

    If UNKNOWN is not in a column's vocabulary, ``unseen="error"`` raises
    :class:`UnseenLabelError` naming the column when any label is unseen, and
    ``unseen="first"`` uses code 0.
    """
    unknown_code = unknown_codes(vocab)
    if unseen == "error":
        for c in cols:
            if c in unknown_code:
                continue
            v = vocab.where(F.col("column") == c).select(F.col("label").alias("_l"))
            missing = df.select(c).distinct().join(v, F.col(c) == F.col("_l"), "left_anti").limit(1).collect()
            if missing:
                raise UnseenLabelError(
                    f"column {c}: label {missing[0][c]!r} is not in the stored vocabulary, which has no {UNKNOWN}"
                )
    return encode_labels(df, vocab, cols, unknown_code)


def scale(df: DataFrame, moments: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    out = []
    for c in df.columns:
        if c in moments:
            mean, sc = moments[c]
            if mean is None or sc is None:
                out.append(F.col(c).cast("double").alias(c))
            else:
                out.append(((F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sc))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def transform(
    features: DataFrame,
    state: PreparationState,
    medians: dict[str, float | None] | None = None,
    unseen: str = "error",
    keep_positive_target: bool = True,
) -> DataFrame:
    """Impute, encode and scale a per-well feature table with a fitted state.

    ``medians`` overrides the stored medians (new batches recompute them on
    themselves).  With ``keep_positive_target`` only wells whose target is
    above zero remain.
    """
    base = _as_double(features)
    imputed = fill_categoricals(impute(base, medians if medians is not None else state.medians))
    encoded = encode(imputed, state.vocabularies, unseen=unseen)
    scaled = scale(encoded, state.moments)
    if keep_positive_target:
        scaled = scaled.where(F.col(TARGET) > 0)
    return scaled.select(*ML_READY_COLUMNS)
