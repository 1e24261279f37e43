"""Row rules that clean the monthly panel.

Two cleanings exist.  The pipeline's (``clean_panel``) filters production
type, then negative volumes with a data-dependent rule, then producing days
and month numbers.  The exploration's (``exploration_rows``) drops every row
with a missing or negative volume, non-positive days or a non-oil type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.text import norm
from wellcast.schema import OIL_PRODUCTION_TYPES, PANEL_COLUMNS, VOLUME_COLUMNS, UNKNOWN


def is_oil_type(col: str = "production_type") -> Column:
    return norm(col).isin(OIL_PRODUCTION_TYPES)


def volumes_valid(cols: list[str] = VOLUME_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
    return cond


def exploration_rows(panel: DataFrame) -> DataFrame:
    """Rows kept by the exploration: valid volumes, days > 0, oil production type."""
    return panel.where(volumes_valid() & (F.col("days") > 0) & is_oil_type())


def fill_landing_zone(df: DataFrame) -> DataFrame:
    return df.withColumn("landing_zone", F.coalesce(F.col("landing_zone"), F.lit(UNKNOWN)))


# ---------------------------------------------------------------------------
# The pipeline's negative-volume rule
# ---------------------------------------------------------------------------


def _state(c: str) -> Column:
    col = F.col(c)
    return F.when(col.isNull(), F.lit("null")).when(col < 0, F.lit("neg")).otherwise(F.lit("ok"))


@dataclass(frozen=True)
class NegativeRule:
    """Which volume columns the negative rule filters, resolved from the data."""

    filtered: tuple[str, ...]

    def predicate(self) -> Column:
        cond = F.lit(True)
        for c in self.filtered:
            cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
        return cond


def resolve_negative_rule(patterns: list[tuple[tuple[str, ...], int]]) -> NegativeRule:
    """Resolve the sequential rule from (state of oil, gas, water, boe) pattern counts.

    Column by column: if a remaining row holds a negative, only non-null,
    non-negative values of that column remain for the next column.
    """
    remaining = [p for p, n in patterns if n > 0]
    filtered = []
    for i, c in enumerate(VOLUME_COLUMNS):
        if any(p[i] == "neg" for p in remaining):
            filtered.append(c)
            remaining = [p for p in remaining if p[i] == "ok"]
    return NegativeRule(tuple(filtered))


def volume_patterns(df: DataFrame) -> list[tuple[tuple[str, ...], int]]:
    """Counts of rows per null / negative / ok pattern of the four volumes (at most 81 rows)."""
    rows = (
        df.groupBy(*[_state(c).alias(f"_s_{c}") for c in VOLUME_COLUMNS])
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return [(tuple(r[f"_s_{c}"] for c in VOLUME_COLUMNS), int(r["n"])) for r in rows]


def negative_rule_for(df: DataFrame) -> NegativeRule:
    return resolve_negative_rule(volume_patterns(df))


@dataclass(frozen=True)
class RuleProfile:
    """Row counts of the panel by rule outcome, from one small aggregate.

    Each entry is ``(type_ok, volume states, days_ok, month_ok) -> rows``;
    there are at most 2 * 81 * 2 * 2 of them whatever the panel size.
    """

    counts: tuple[tuple[tuple, int], ...]

    def rule(self) -> NegativeRule:
        typed = [(k[1:5], n) for k, n in self.counts if k[0]]
        return resolve_negative_rule(typed)

    def removed_per_rule(self) -> list[int]:
        rule = self.rule()
        idx = [VOLUME_COLUMNS.index(c) for c in rule.filtered]
        total = sum(n for _, n in self.counts)
        typed = [(k, n) for k, n in self.counts if k[0]]
        kept_neg = [(k, n) for k, n in typed if all(k[1 + i] == "ok" for i in idx)]
        kept_days = [(k, n) for k, n in kept_neg if k[5]]
        kept_month = [(k, n) for k, n in kept_days if k[6]]
        sizes = [total] + [sum(n for _, n in rows) for rows in (typed, kept_neg, kept_days, kept_month)]
        return [sizes[i] - sizes[i + 1] for i in range(4)]


def rule_profile(panel: DataFrame) -> RuleProfile:
    """Counts by (oil type, four volume states, days > 0, month >= 1) in one pass."""
    keys = [
        F.coalesce(is_oil_type(), F.lit(False)).alias("t"),
        *[_state(c).alias(f"_s_{c}") for c in VOLUME_COLUMNS],
        F.coalesce(days_rule(), F.lit(False)).alias("d"),
        month_rule().alias("m"),
    ]
    rows = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()
    return RuleProfile(tuple(
        ((bool(r["t"]), *[r[f"_s_{c}"] for c in VOLUME_COLUMNS], bool(r["d"]), bool(r["m"])), int(r["n"]))
        for r in rows
    ))


# ---------------------------------------------------------------------------
# clean_panel
# ---------------------------------------------------------------------------


def type_rule(panel: DataFrame) -> DataFrame:
    """Rule 1: oil production types only; the type column is normalised."""
    return panel.where(is_oil_type()).withColumn("production_type", norm("production_type"))


def days_rule() -> Column:
    return F.col("days") > 0


def month_rule() -> Column:
    return F.col("month_no").isNotNull() & (F.col("month_no") >= 1)


def clean_panel(panel: DataFrame, rule: NegativeRule | None = None) -> DataFrame:
    """Apply the pipeline's four row rules in order to a typed panel.

    The negative rule depends on every row left after the type rule, so it is
    resolved by one small aggregate first (``rule`` may be passed when known).
    """
    typed = type_rule(panel)
    if rule is None:
        rule = negative_rule_for(typed)
    return typed.where(rule.predicate() & days_rule() & month_rule()).select(*PANEL_COLUMNS)


def funnel_levels(panel: DataFrame, rule: NegativeRule) -> DataFrame:
    """Tag each row with how many of the four row rules it passes in order (0-4)."""
    level = (
        F.when(~is_oil_type() | F.col("production_type").isNull(), 0)
        .when(~rule.predicate(), 1)
        .when(~days_rule() | F.col("days").isNull(), 2)
        .when(~month_rule(), 3)
        .otherwise(4)
    )
    return panel.select("well_id", "month_no", level.alias("level"))


def cleaning_funnel(panel: DataFrame, min_months: int = 12) -> DataFrame:
    """Rows and wells before, removed at and after each cleaning rule.

    One pass tags rows with the number of rules they pass; a pre-aggregate by
    (well, level) then feeds both the per-well short-well rule and the counts,
    so no step needs a well's rows in one place.
    """
    rule = negative_rule_for(type_rule(panel))
    tagged = funnel_levels(panel, rule)
    per_well_level = tagged.groupBy("well_id", "level").agg(
        F.count(F.lit(1)).alias("n"), F.max("month_no").alias("max_month")
    )
    per_well = per_well_level.groupBy("well_id").agg(
        F.max("level").alias("top"),
        F.max(F.when(F.col("level") == 4, F.col("max_month"))).alias("m4"),
        F.sum(F.when(F.col("level") == 4, F.col("n"))).alias("n4"),
        *[
            F.sum(F.when(F.col("level") >= s, F.col("n"))).alias(f"ge{s}")
            for s in range(0, 5)
        ],
    )
    passes5 = F.col("m4") >= min_months
    both = per_well.agg(
        *[F.coalesce(F.sum(f"ge{s}"), F.lit(0)).alias(f"r{s}") for s in range(0, 5)],
        F.coalesce(F.sum(F.when(passes5, F.col("n4"))), F.lit(0)).alias("r5"),
        *[F.count(F.when(F.col("top") >= s, 1)).alias(f"w{s}") for s in range(1, 5)],
        F.count(F.when(passes5, 1)).alias("w5"),
    )
    names = ["production_type", "negative_volumes", "producing_days", "month_number", "short_wells"]
    steps = []
    for s, name in enumerate(names, start=1):
        steps.append(
            F.struct(
                F.lit(s).alias("step"),
                F.lit(name).alias("rule"),
                F.col(f"r{s - 1}").cast("long").alias("rows_before"),
                (F.col(f"r{s - 1}") - F.col(f"r{s}")).cast("long").alias("rows_removed"),
                F.col(f"r{s}").cast("long").alias("rows_after"),
                F.col(f"w{s}").cast("long").alias("wells_after"),
            )
        )
    return both.select(F.explode(F.array(*steps)).alias("s")).select("s.*")


def drop_short_wells(clean: DataFrame, min_months: int = 12) -> DataFrame:
    """Keep every row of wells whose largest month number reaches ``min_months``."""
    keep = clean.groupBy("well_id").agg(F.max("month_no").alias("_m")).where(F.col("_m") >= min_months)
    return clean.join(keep.select("well_id"), "well_id", "left_semi")


# ---------------------------------------------------------------------------
# Restatements
# ---------------------------------------------------------------------------


def latest_reports(panel: DataFrame) -> DataFrame:
    """Each production row once, with the oil value and time of its latest report.

    Rows that differ only in ``oil`` and ``reported_at`` are reports of one
    production row.  Of reports made at the same time the larger oil value counts.
    Each row moves once, next to the others of its well and year, which pack well together.
    """
    same = [c for c in panel.columns if c not in ("oil", "reported_at")]
    near = panel.withColumn("_year", F.year("production_date")).repartition("well_id", "_year")
    latest = near.groupBy("_year", *same).agg(F.max(F.struct("reported_at", "oil")).alias("_latest"))
    return latest.select(*same, "_latest.*").select(*panel.columns)
