"""Where jobs keep what they write: tables, fitted state, models and checkpoints.

Everything lives under one shared folder.  It is taken from the session:
``spark.wellcast.tables.dir`` when set, else a ``wellcast`` folder inside the
cluster's ``spark.checkpoint.dir``, else inside ``spark.sql.warehouse.dir``.
Results of one input folder are kept apart from those of another by a short
fingerprint of the input files, so a rerun on changed inputs never reads stale
state.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_CONF = "spark.wellcast.tables.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, setting one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def tables_root(spark: SparkSession) -> str:
    root = _conf(spark, TABLES_DIR_CONF)
    if root:
        return root.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        base = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return base.rstrip("/") + "/wellcast"


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def source_fingerprint(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    """Short stable id of an input folder and the state (size, modification time) of its tables."""
    h = hashlib.sha1()
    local = _local_path(source_dir)
    h.update((os.path.abspath(local) if local is not None else source_dir).encode())
    for name in sorted(tables):
        h.update(name.encode())
        jpath, fs = _hadoop_path(spark, f"{source_dir.rstrip('/')}/{name}.parquet")
        if fs.exists(jpath):
            status = fs.getFileStatus(jpath)
            size = fs.getContentSummary(jpath).getLength()
            h.update(f"{size}:{status.getModificationTime()}".encode())
        else:
            h.update(b"missing")
    return h.hexdigest()[:16]


def table_path(spark: SparkSession, source_dir: str, name: str, tables: list[str] | None = None) -> str:
    """Location of a derived table ``name`` for the inputs in ``source_dir``."""
    fp = source_fingerprint(spark, source_dir, tables or ["well_months"])
    return f"{tables_root(spark)}/{fp}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was fully committed (its job wrote the success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps start from the stored rows
    instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
