"""K-d tree sharding: equal-sized shards of rows that are alike in metadata.

The table is split in two at the weighted median along its widest metadata
dimension, each half again along its own widest dimension, and so on until the
leaves reach the target size.  Leaves are the shards.

Only metadata moves: the caller passes ids, sizes and coordinates, not texts.
A level of the tree costs three aggregates over that slim table, for all its
nodes at once.  The median comes from two histograms with a fixed number of
bins: one along the dimension, one over a hash of the id inside the bin that
holds the median.  So a value shared by a third of all rows is split like any
other, and no task ever sorts a node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

BINS = 4096
#: A shard's rows are numbered in groups: so many at least, more for large tables.
LEAST_GROUPS, ROWS_PER_GROUP = 32, 1_000_000


def _cuts(tree: DataFrame) -> DataFrame:
    """One row per node: its widest dimension and where that is cut."""
    sides = (tree.select("__node", "__size", F.posexplode("__at").alias("axis", "v"))
                 .groupBy("__node", "axis")
                 .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("__size").alias("size")))
    boxes = (sides.groupBy("__node")
                  .agg(F.max(F.struct((F.col("high") - F.col("low")).alias("width"),
                                      (-F.col("axis")).alias("first"), "low", "size")).alias("b"))
                  .select("__node", (1 - F.col("b.first")).alias("__axis"), F.col("b.low").alias("__low"),
                          F.col("b.width").alias("__width"), (F.col("b.size") / 2).alias("__half")))
    before = Window.partitionBy("__node").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")
    along = (tree.join(F.broadcast(boxes), "__node")
                 .groupBy("__node", "__axis", "__low", "__width", "__half", _bin().alias("bin"))
                 .agg(F.sum("__size").alias("size"))
                 .select("*", running)
                 .filter(F.col("before") + F.col("size") >= F.col("__half"))
                 .groupBy("__node", "__axis", "__low", "__width", "__half")
                 .agg(F.min(F.struct("bin", "before")).alias("m"))
                 .select("__node", "__axis", "__low", "__width", F.col("m.bin").alias("__middle"),
                         (F.col("__half") - F.col("m.before")).alias("__rest")))
    inside = (tree.join(F.broadcast(along), "__node").filter(_bin() == F.col("__middle"))
                  .groupBy("__node", "__rest", F.col("__hash").alias("bin"))
                  .agg(F.sum("__size").alias("size"))
                  .select("*", running)
                  .groupBy("__node")
                  .agg(F.coalesce(F.max(F.when(F.col("before") + F.col("size") / 2 < F.col("__rest"),
                                               F.col("bin") + 1)), F.lit(0)).alias("__cut")))
    return along.drop("__rest").join(inside, "__node")


def _bin() -> Column:
    """The row's bin along its node's widest dimension."""
    place = F.floor((F.element_at("__at", F.col("__axis")) - F.col("__low")) / F.col("__width") * BINS)
    return F.when(F.col("__width") > 0, F.least(place, F.lit(BINS - 1))).otherwise(F.lit(0).cast("long"))


def kdtree_shards(rows: DataFrame, row_id: str, size: str, dims: Sequence[Column],
                  target: float) -> DataFrame:
    """``rows`` with ``shard``, and ``slot``: gapless places from 0 in the shard.

    ``size`` is what shards balance, ``target`` the size a leaf may have, and
    ``dims`` are numeric coordinates on comparable scales.  Shard sizes differ
    by about one row a level.  Pass metadata columns only: the rows are kept in
    the checkpoint folder while the tree grows.

    Null sizes count as 0 and null or NaN coordinates as 0.  Rows with one id
    stay together.  Columns of the same names are replaced.  A table no larger than ``target`` is one shard; an empty
    table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    at = F.array(*[F.coalesce(F.nanvl(d.cast("double"), F.lit(0.0)), F.lit(0.0)) for d in dims])
    tree = rows.select("*", F.coalesce(F.col(size), F.lit(0)).alias("__size"), at.alias("__at"),
                       F.pmod(F.xxhash64(row_id), F.lit(BINS)).alias("__hash")).checkpoint()
    total, n = tree.agg(F.coalesce(F.sum("__size"), F.lit(0)), F.count(F.lit(1))).first()
    levels = max(0, math.ceil(math.log2(max(total, 1) / target)))
    tree = tree.withColumn("__node", F.lit(0).cast("long"))
    for _ in range(levels):
        # One row per open node: no more than total / target, whatever the rows.
        cuts = _cuts(tree).checkpoint()
        upper = (_bin() > F.col("__middle")) | ((_bin() == F.col("__middle")) & (F.col("__hash") >= F.col("__cut")))
        tree = (tree.join(F.broadcast(cuts), "__node")
                    .withColumn("__node", F.col("__node") * 2 + upper.cast("long"))
                    .drop("__axis", "__low", "__width", "__middle", "__cut"))
    return _numbered(tree, row_id, max(LEAST_GROUPS, n // ROWS_PER_GROUP)).select(
        *(c for c in rows.columns if c not in ("shard", "slot")), F.col("__node").cast("int").alias("shard"), "slot")


def _numbered(tree: DataFrame, row_id: str, groups: int) -> DataFrame:
    """Adds ``slot``.  Hashed groups of a shard are numbered apart and then
    moved up by the rows of the shard's groups before them."""
    group = F.pmod(F.xxhash64(row_id, F.lit(1)), F.lit(groups)).alias("__group")
    tree = tree.select("*", group)
    sizes = tree.groupBy("__node", "__group").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("__node").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__node", "__group", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__node", "__group").orderBy(row_id))
    return tree.join(starts, ["__node", "__group"]).withColumn("slot", F.col("__start") + place - 1)
