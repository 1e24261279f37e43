"""wellcast: first-year oil analytics for monthly well production panels, on Spark.

The package turns a monthly production export (one row per well and producing
month) into cleaned panels, per-well feature tables, exploration statistics,
tree-model runs and batch scoring of free-text advisor requests.  Every job is
a Spark DataFrame plan: operators take and return DataFrames, and the jobs in
``wellcast.plans`` read a folder of Parquet tables and write their results
next to Spark's shared checkpoint folder.

Layout:

* ``sources``    -- typed readers for the panel, request log and run store.
* ``functions``  -- column expressions (text normalisation, statistics) and
                    distributed exact ranks and quantiles.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs with the signature ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming versions of the panel and scoring jobs.
"""

__version__ = "0.1.0"
