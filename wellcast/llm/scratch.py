"""Intermediate tables in the session's shared checkpoint folder.

A stored table cuts the lineage: when executors are lost, later stages read the
files again instead of repeating the work before them.
"""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

from wellcast.storage import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back; removed when the program ends."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove, spark.sparkContext, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(context, path: str) -> None:
    try:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
    except (Py4JError, AttributeError, OSError):
        pass  # the session's JVM has ended already; the folder's retention rule removes the files
