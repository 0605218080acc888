"""Files in the shared work folder that tasks open by themselves."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a table that may be sent whole to every executor.
BROADCAST_BYTES = 64 << 20


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark uses for it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString()


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a qualified name, for use in a task."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def listed(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``path`` and ``length`` of a folder's files; their content is not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
                 .select("path", "length"))


def small_batches(spark: SparkSession) -> None:
    """Bounds what Spark sends to a Python worker at once, whatever the rows' size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def written(table: DataFrame, size: Column) -> DataFrame:
    """The table from the checkpoint folder, marked for broadcast if its rows hold few
    bytes; ``size`` is about what a row takes.  Larger tables are joined by shuffle."""
    table = table.checkpoint()
    total = table.agg(F.coalesce(F.sum(size.cast("long")), F.lit(0))).first()[0]
    return F.broadcast(table) if total <= BROADCAST_BYTES else table
