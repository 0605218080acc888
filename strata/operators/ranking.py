"""Per-group extremes, top-k and medians that stay distributed under skew.

A window partitioned by a group key runs each group in one task, so a hot
group (a season, a busy circuit, the dominant team) becomes one long task.
These operators use partial aggregates, salted buckets or range partitioning
instead, so no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import with_ordinal


def rows_at_group_max(df: DataFrame, group: Sequence[str], value: str,
                      minimum: bool = False) -> DataFrame:
    """Rows whose ``value`` equals the maximum (or minimum) of their group;
    ties all kept.  The extreme is a partial aggregate joined back on
    (group, value), so a hot group is combined map-side."""
    agg = F.min(value) if minimum else F.max(value)
    renamed = [f"__k{i}" for i in range(len(group))]
    best = df.groupBy(*[F.col(g).alias(k) for g, k in zip(group, renamed)]).agg(
        agg.alias("__best"))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, renamed)] + \
        [F.col(value) == F.col("__best")]
    return df.join(best, cond, "left_semi")


def top_k_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int,
                    rank_name: str = "rank", buckets: int = 16,
                    bucket_key: Sequence[str] = ()) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a greater ``value``) is at
    most ``k``, with that rank; ties at the cut are included.

    First pass: rank inside (group, hash bucket) and keep rank <= k.  A row in
    the global top k has a bucket rank no worse, so the survivors hold every
    answer, at most ``k * buckets`` (plus ties) per group.  Second pass ranks
    those survivors per group, which gives the exact global rank.
    """
    salt_cols = [F.col(c) for c in (bucket_key or df.columns)]
    bucketed = df.withColumn("__bucket", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    first = Window.partitionBy(*group, "__bucket").orderBy(F.col(value).desc())
    survivors = (bucketed.withColumn("__r", F.rank().over(first))
                         .filter(F.col("__r") <= k).drop("__r", "__bucket"))
    final = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (survivors.withColumn(rank_name, F.rank().over(final).cast("bigint"))
                     .filter(F.col(rank_name) <= k))


def exact_median(df: DataFrame, group: Sequence[str], value: str,
                 name: str = "median", count_name: str = "n") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even
    count) without holding a group in memory.

    Rows get a global ordinal over (group, value) from a range-partitioned
    sort; a group's first ordinal and size come from a partial aggregate, so
    the middle rows are found by arithmetic and a join, never by collecting.
    """
    order: list[Column] = [F.col(g).asc_nulls_first() for g in group] + [F.col(value).asc()]
    ranked = with_ordinal(df.filter(F.col(value).isNotNull()), order, "__ord")
    renamed = [f"__k{i}" for i in range(len(group))]
    sizes = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(group, renamed)]).agg(
        F.min("__ord").alias("__first"), F.count(F.lit(1)).alias(count_name))
    located = (ranked.join(sizes, [F.col(g).eqNullSafe(F.col(k))
                                   for g, k in zip(group, renamed)])
                     .drop(*renamed))
    pos = F.col("__ord") - F.col("__first") + 1
    lower = F.floor((F.col(count_name) + 1) / 2)
    upper = F.ceil((F.col(count_name) + 1) / 2)
    middle = located.filter((pos == lower) | (pos == upper))
    return (middle.groupBy(*group, count_name)
                  .agg(F.avg(F.col(value).cast("double")).alias(name)))
