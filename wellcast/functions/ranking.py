"""Distributed exact ranks and quantiles.

Spark's ``percentile`` keeps every value of a group in one aggregation buffer,
and a window without a partition runs in a single task.  Both break down when
one group (or the whole table) holds billions of rows.  The helpers here rank
by a range-partitioned sort instead:

1. (quantiles only) a mergeable sketch brackets every wanted rank, and values
   outside the brackets are only counted, so a sort sees a small share of the
   values; the rest are pre-counted per ``(group, value)``, so a value repeated
   a billion times is one row;
2. the rows are range-partitioned and sorted on ``(group, value)``; each row
   is tagged with its partition and its position inside the partition, and the
   result is checkpointed so the partition assignment is fixed;
3. per-partition totals (at most partitions + groups rows) give every
   partition its offset, and ``offset + local position`` is the global rank.

A hot group simply spans several range partitions, so no task ever holds more
than one partition's share of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.storage import reliable_checkpoint

SKETCH_ACCURACY = 10_000
BRACKET = 0.002  # share of the values on each side of a wanted rank that are sorted
SMALL_GROUP = 10_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def global_row_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    rank_col: str = "_rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based global rank of every row in ascending ``order_cols`` order.

    Rows tied on all order columns get distinct, arbitrary consecutive ranks;
    pass a unique tie-break column to make the ranking fully deterministic.
    """
    parts = _partitions(df, num_partitions)
    ordered = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_ix", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    per_part = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_pc"), F.min("_ix").alias("_first")
    )
    # One row per partition: the offset table is bounded by the partition count.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_first", F.coalesce(F.sum("_pc").over(w), F.lit(0)).alias("_off")
    )
    ranked = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (F.col("_off") + F.col("_ix") - F.col("_first") + 1).cast("long")
    )
    return ranked.drop("_pid", "_ix", "_first", "_off")


def weighted_positions(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Distinct (group, value) rows with their sorted position span in the group.

    Output columns: the group columns, ``value_col``, ``_w`` (how many rows hold
    the value), ``_start`` (0-based position of its first copy among the
    group's sorted non-null values) and ``_n`` (non-null values in the group).
    """
    g = list(group_cols)
    parts = _partitions(df, num_partitions)
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ordered = (
        counted.repartitionByRange(parts, *g, value_col)
        .sortWithinPartitions(*g, value_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_ix", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    local_w = Window.partitionBy("_pid", *g).orderBy("_ix").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ordered.withColumn("_cum", F.sum("_w").over(local_w))
    per_part = ordered.groupBy("_pid", *g).agg(F.sum("_w").alias("_pw"))
    before = (Window.partitionBy(*g) if g else Window).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    offsets = per_part.select(
        F.col("_pid").alias("_opid"),
        *[F.col(c).alias(f"_o_{c}") for c in g],
        F.coalesce(F.sum("_pw").over(before), F.lit(0)).alias("_off"),
        F.sum("_pw").over(whole).alias("_n"),
    )
    cond = local["_pid"] == offsets["_opid"]
    for c in g:
        cond = cond & local[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = local.join(offsets, cond)
    return joined.select(
        *g,
        value_col,
        "_w",
        (F.col("_off") + F.col("_cum") - F.col("_w")).alias("_start"),
        "_n",
    )


def bracketed_values(
    df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Group and value columns, values far from every wanted quantile moved to a common one.

    The sketch's ranks are wrong by at most n / ``SKETCH_ACCURACY``, a twentieth of
    ``BRACKET``, so each wanted rank lies inside its bracket.  A value between two
    brackets takes the upper edge of the lower one, and one below all takes the
    least value: order and counts stay as they were at every wanted position.
    Groups of fewer than ``SMALL_GROUP`` values keep them all.
    """
    g = list(group_cols)
    values = df.where(F.col(value_col).isNotNull()).select(*g, value_col)
    wanted = sorted(set(probs))
    cuts = [cut for p in wanted for cut in (max(p - BRACKET, 0.0), min(p + BRACKET, 1.0))]
    edges = values.groupBy(*[F.col(c).alias(f"_e_{c}") for c in g]).agg(
        F.count(F.lit(1)).alias("_size"), F.min(value_col).alias("_least"),
        F.percentile_approx(value_col, cuts, SKETCH_ACCURACY).alias("_cuts"),
    )
    v = F.col(value_col)
    if g:
        same = [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in g]
        values = values.join(edges, same)
        size, moved, cut = F.col("_size"), F.col("_least"), [F.col("_cuts")[i] for i in range(len(cuts))]
    else:
        row = edges.first()
        size, moved, cut = F.lit(row["_size"]), F.lit(row["_least"]), [F.lit(c) for c in row["_cuts"] or cuts]
    for low, high in zip(cut[::2], cut[1::2]):
        moved = F.when(v >= low, F.least(v, high)).otherwise(moved)
    return values.select(*g, F.when(size < SMALL_GROUP, v).otherwise(moved).alias(value_col))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Mapping[str, float],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group, exactly.

    For the sorted non-null values x0..x(n-1) of a group, quantile p is taken at
    position p*(n-1), between its two neighbours.  Returns the group columns,
    ``n`` and one column per entry of ``probs``.  Groups without values are
    absent.
    """
    g = list(group_cols)
    near = bracketed_values(df, value_col, list(probs.values()), g)
    pos = weighted_positions(near, value_col, g, num_partitions)
    v = F.col(value_col)
    start = F.col("_start")
    end = F.col("_start") + F.col("_w")
    n = F.col("_n")
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        at = F.lit(float(p)) * (n - 1)
        lo = F.floor(at)
        hi = F.ceil(at)
        aggs.append(F.max(F.when((start <= lo) & (lo < end), v)).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < end), v)).alias(f"_hi_{name}"))
        aggs.append(F.max(at - lo).alias(f"_fr_{name}"))
    agg = pos.groupBy(*g).agg(*aggs)
    outs = [F.col(c) for c in g] + [F.col("n")]
    for name in probs:
        lo_v, hi_v, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        outs.append(F.when(fr == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * fr).alias(name))
    return agg.select(*outs)


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Mapping[str, float],
    group_cols: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error at most n / accuracy.

    Groups of fewer than ``SMALL_GROUP`` values, where one rank is a large share, are
    answered exactly, with interpolation.
    """
    names = list(probs)
    wanted = [float(probs[k]) for k in names]
    g = list(group_cols) or ["_all"]
    values = df.where(F.col(value_col).isNotNull())
    if not group_cols:
        values = values.withColumn("_all", F.lit(0))
    n = F.count(F.lit(1)).alias("n")
    sketched = values.groupBy(*g).agg(n, F.percentile_approx(value_col, wanted, accuracy).alias("_q"))
    small = sketched.where(F.col("n") < SMALL_GROUP).select(*[F.col(c).alias(f"_s_{c}") for c in g])
    few = values.join(small, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in g], "left_semi")
    exact = few.groupBy(*g).agg(n, F.percentile(value_col, wanted).alias("_q"))
    both = sketched.where(F.col("n") >= SMALL_GROUP).unionByName(exact)
    return both.select(*group_cols, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
