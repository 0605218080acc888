"""Distributed ordinals: 1-based places in a total order without one task.

A global ``row_number()`` window moves every row into a single partition.
Here the rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row count of all earlier partitions.  The
side table of per-partition counts has one row per partition, a bound set by
the partition count, so broadcasting it is safe.

The range bounds come from sampling, and an input that passed through a
shuffle can arrive in another order when evaluated again, giving other
bounds.  The partitioned rows are therefore checkpointed (reliably, to the
session's checkpoint folder) once, and both the numbering and the counts read
that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the places
    to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .withColumn("__part", F.spark_partition_id())
                .checkpoint(eager=True))
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__rows").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    return (local.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
                 .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
                 .drop("__part", "__local", "__offset"))
