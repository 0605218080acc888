"""Keyed merge operators as plain DataFrame transformations.

``upsert_rows`` is the state an upsert produces; ``classify_changes`` tells
for every key whether an upsert inserts, updates or keeps it.  Both are one
shuffle on the key (or a broadcast of the smaller side, chosen by Spark from
runtime sizes).  Keys compare with SQL equality, so a key with a NULL part
never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source does not hold, plus every source row.
    A matched key takes the source row whole, NULLs included."""
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(source).select(*target.columns)


def classify_changes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     ignore: Sequence[str] = ()) -> DataFrame:
    """One row per key of either side: ``change`` is 'inserted' (source only),
    'kept' (target only) or 'updated' (both); ``values_changed`` is true for
    an updated key whose rows differ in any column outside ``ignore`` (NULL
    equals NULL)."""
    compared = [c for c in target.columns if c not in keys and c not in ignore]
    t = target.select(*keys, F.struct(*compared).alias("__t"), F.lit(True).alias("__in_t"))
    s = source.select(*keys, F.struct(*compared).alias("__s"), F.lit(True).alias("__in_s"))
    both = t.join(s, list(keys), "full_outer")
    change = (F.when(F.col("__in_t").isNull(), F.lit("inserted"))
               .when(F.col("__in_s").isNull(), F.lit("kept"))
               .otherwise(F.lit("updated")))
    differs = F.coalesce(F.col("__in_t") & F.col("__in_s")
                         & ~F.col("__t").eqNullSafe(F.col("__s")), F.lit(False))
    return both.select(*keys, change.alias("change"), differs.alias("values_changed"))
