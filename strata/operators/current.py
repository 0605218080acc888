"""Resolving keyed rows that arrive in many extracts.

Landing tables carry every extract ever delivered, so a key can occur many
times: re-sent corrections, replayed extracts and exact repeats.  These
operators reduce such a table to one row per key without collecting anything:
each is one shuffle on the key followed by per-partition work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAMP = "extract_ts"


def key_has_null(keys: Sequence[str]) -> Column:
    """True when any key part is NULL (such keys never match in an upsert)."""
    return F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull()


def current_rows(df: DataFrame, keys: Sequence[str],
                 stamp: str = STAMP, near: Sequence[str] = ()) -> DataFrame:
    """Per key, the row of the key's newest stamp.

    Exact repeats count once; a key whose newest stamp holds two different
    rows is ambiguous and left out.  All columns are kept unchanged.

    Plan: one hash exchange on the key, one sort and one window.  Rows are told
    apart by a hash taken in the scan, so of the other columns only those that
    the caller reads are shuffled.

    ``near`` names a part of the key of which no value has very many rows.  Whole rows
    are then dealt by it, which compress better than rows with a hash, and later steps
    for each value of it, such as windows over a race, need no other shuffle.
    """
    if near:
        df = df.repartition(*near)
    # Up to a key's first row, the running frame holds all rows of its newest stamp.
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(stamp))
    return (df.withColumn("__row", row_hash(df))
              .withColumns({"__place": F.row_number().over(newest_first),
                            "__least": F.min("__row").over(newest_first),
                            "__most": F.max("__row").over(newest_first)})
              .filter((F.col("__place") == 1) & (F.col("__least") == F.col("__most")) & F.col(stamp).isNotNull())
              .select(*df.columns))


def row_hash(df: DataFrame) -> Column:
    """64 bits that tell the rows of one key and stamp apart.  The hash skips NULLs, so
    which columns are NULL is hashed too."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   stamp: str = STAMP) -> DataFrame:
    """Per key, the row(s) with the greatest stamp, exact repeats collapsed.

    Unlike :func:`current_rows` nothing is dropped when the newest stamp of a
    key holds two different rows; both are returned.
    """
    by_key = Window.partitionBy(*keys)
    return (df.withColumn("__newest", F.max(stamp).over(by_key))
              .filter(F.col(stamp) == F.col("__newest"))
              .drop("__newest")
              .dropDuplicates())


def latest_batch(df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """All rows whose stamp equals the table-wide maximum stamp.

    This is the newest batch, not the newest row per key: keys found only in
    older batches are absent.  The maximum is a one-row aggregate, so it is
    broadcast and the table itself is never shuffled.
    """
    newest = df.agg(F.max(stamp).alias("__newest"))
    return (df.join(F.broadcast(newest), F.col(stamp) == F.col("__newest"),
                    "left_semi"))


def conflicting_keys(df: DataFrame, keys: Sequence[str],
                     batch: Sequence[str] = (STAMP,)) -> DataFrame:
    """Keys that hold two or more different rows inside one batch.

    Exact repeats are not conflicts.  Returns ``batch + keys`` with ``rows``
    (all rows of the group) and ``distinct_rows``.  Keys with a NULL part are
    included; callers that upsert drop them because they never match.
    """
    group = [*batch, *keys]
    distinct_counts = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
                         .groupBy(*group)
                         .agg(F.sum("__n").alias("rows"),
                              F.count(F.lit(1)).alias("distinct_rows")))
    return distinct_counts.filter(F.col("distinct_rows") > 1)


def keyed_state(df: DataFrame, keys: Sequence[str],
                stamp: str = STAMP) -> DataFrame:
    """The state a keyed table reaches when every batch is upserted in stamp
    order with SQL equality on the key.

    Rows whose key has no NULL part: per key, the row(s) of the newest stamp,
    exact repeats once.  Rows with a NULL key part never match, so every
    distinct one stays.
    """
    null_key = key_has_null(keys)
    keyed = latest_per_key(df.filter(~null_key), keys, stamp)
    return keyed.unionByName(df.filter(null_key).dropDuplicates())
