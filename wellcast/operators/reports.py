"""Production totals, and the well headers that complete a panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.text import company_name, nan_to_null, norm
from wellcast.schema import COMPLETION_COLUMNS, PANEL_DOUBLE_COLUMNS, UNKNOWN

REPORTED_VOLUMES = ["oil", "gas", "water"]
HEADER_COLUMNS = ["reservoir", "landing_zone", "county", *COMPLETION_COLUMNS]
SHORT_WELL_ID = r"^[0-9]{2}-[0-9]{3}-[0-9]{5}\z"
#: Oil that is not allocated to wells is reported under this number.
POOL_ID = "96-000-00000-00-00"
ROWS_PER_PARTITION = 100_000


def production_report(rows: DataFrame) -> DataFrame:
    """Wells and volumes of each month for the basin and each county, reservoir and operator.

    ``oil_share`` is the part of the basin's oil of that month, ``oil_year_ago`` the oil
    of the same name twelve months before.  Rows are summed for each well and month
    first, so that the four levels repeat sums and not reports.  All rows of a well and
    month are in one partition, where the wells of every level are told apart.
    """
    names = {"county": norm("county"), "reservoir": norm("reservoir"), "operator": company_name("operator")}
    month = F.trunc("production_date", "MM").alias("month")
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in REPORTED_VOLUMES]
    placed = rows.where(F.col("production_date").isNotNull()).select(
        month, "well_id", *[F.coalesce(c, F.lit(UNKNOWN)).alias(level) for level, c in names.items()], *REPORTED_VOLUMES,
    ).repartition(1 + rows.count() // ROWS_PER_PARTITION, "month", "well_id")
    wells = placed.groupBy("month", "well_id", *names).agg(*sums)
    levels = F.array(F.struct(F.lit("basin").alias("level"), F.lit("ALL").alias("name")), *[
        F.struct(F.lit(level).alias("level"), F.col(level).alias("name")) for level in names])
    totals = wells.select("month", "well_id", *REPORTED_VOLUMES, F.inline(levels)).groupBy("month", "level", "name").agg(
        F.count_distinct("well_id").alias("wells"), *sums)
    basin = F.max(F.when(F.col("level") == "basin", F.col("oil"))).over(Window.partitionBy("month"))
    number = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy("level", "name").orderBy(number).rangeBetween(-12, -12)
    return totals.select(
        "month", "level", "name", "wells", *REPORTED_VOLUMES,
        F.when(basin != 0, F.col("oil") / basin).alias("oil_share"), F.max("oil").over(year_ago).alias("oil_year_ago"))


def full_well_ids(panel: DataFrame) -> DataFrame:
    """The panel with short well numbers written in full and NaN as null."""
    well = F.col("well_id")
    full = F.when(well.rlike(SHORT_WELL_ID), F.concat(well, F.lit("-00-00"))).otherwise(well)
    return panel.withColumns({"well_id": full} | {c: nan_to_null(c) for c in PANEL_DOUBLE_COLUMNS})


def well_headers(panel: DataFrame) -> DataFrame:
    """One row for each well: the first known value of every header column, by month and time of report."""
    def first(c: str) -> Column:
        order = F.struct(F.col("month_no").isNull(), "month_no", "reported_at", F.col(c).alias("value"))
        return F.min(F.when(F.col(c).isNotNull(), order))["value"].alias(c)

    return panel.where(F.col("well_id") != POOL_ID).groupBy("well_id").agg(*[first(c) for c in HEADER_COLUMNS])


def merge_headers(panel: DataFrame, headers: DataFrame) -> DataFrame:
    """The panel with gaps filled from the wells' headers, and oil per perforated foot where it follows.

    The pool, which may hold a large part of all rows, has no header.  Its rows get join keys
    of their own that match no well, so that they do not all meet in one task.
    """
    known = headers.select(F.col("well_id").alias("_well"), *[F.col(c).alias(f"_{c}") for c in HEADER_COLUMNS])
    apart = F.concat(F.lit(f"{POOL_ID} "), F.xxhash64(*panel.columns).cast("string"))
    key = F.when(F.col("well_id") == POOL_ID, apart).otherwise(F.col("well_id"))
    merged = panel.join(known, key == F.col("_well"), "left").withColumns(
        {c: F.coalesce(c, f"_{c}") for c in HEADER_COLUMNS})
    per_foot = F.when(F.col("_well").isNotNull() & (F.col("perf_interval") > 0), F.col("oil") / F.col("perf_interval"))
    return merged.withColumn("oil_per_perf_ft", F.coalesce("oil_per_perf_ft", per_foot)).select(*panel.columns)
