"""A skill rating of every driver, from who finished ahead of whom.

Ratings are a recurrence: each race changes the ratings that the next one starts from, so
race days follow each other.  They are dealt to blocks of consecutive days with a bounded
number of entries.  One task works through a block, all races of a day at once, with the
ratings of just the drivers in it; the table of ratings is written between blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.racing import current
from strata.session import checkpoint_root

# The function below runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Where drivers start, how much one race can change, and the lead that wins ten to one.
START, STEP, TENFOLD = 1500.0, 32.0, 400.0
#: Entries that one task takes, unless a single day has more.
BLOCK_ENTRIES = 1_000_000

RATINGS = "driverId bigint, rating double, races bigint, last_race date"


def day_changes(race: np.ndarray, place: np.ndarray, rating: np.ndarray) -> np.ndarray:
    """What the races of one day change in the rating of each entry; ``race`` is sorted.

    A driver gains for each rival beaten, more for a higher rated one, and loses to each
    rival ahead; a shared place counts as half of both.
    """
    change = np.zeros(len(race))
    first = np.flatnonzero(np.diff(race, prepend=race[0] - 1))
    size = np.diff(np.append(first, len(race)))
    for n in np.unique(size[size > 1]):
        rows = first[size == n][:, None] + np.arange(n)
        mine, rival = rating[rows][:, :, None], rating[rows][:, None, :]
        ahead = np.sign(place[rows][:, None, :] - place[rows][:, :, None]) / 2 + 0.5
        expected = 1 / (1 + 10 ** ((rival - mine) / TENFOLD))
        change[rows] = STEP / (n - 1) * (ahead - expected).sum(axis=2)
    return change


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block of entries, by day and race, to the ratings of its drivers."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    day, race, place, driver, rating, races = (table[c].to_numpy() for c in ("day", "raceId", "place", "driverId", "rating", "races"))
    drivers, at, who = np.unique(driver, return_index=True, return_inverse=True)
    now, last = rating[at].copy(), np.zeros(len(drivers), np.int32)
    starts = np.flatnonzero(np.diff(day, prepend=day[0] - 1))
    for a, z in zip(starts, [*starts[1:], len(day)]):
        np.add.at(now, who[a:z], day_changes(race[a:z], place[a:z], now[who[a:z]]))
        last[who[a:z]] = day[a]
    yield pa.RecordBatch.from_arrays(
        [pa.array(drivers), pa.array(now), pa.array(races[at] + np.bincount(who)), pa.array(last).cast(pa.date32())],
        ["driverId", "rating", "races", "last_race"])


def driver_ratings_of(results: DataFrame, races: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Rating, races and last race of every driver with a result.

    All races of a date count from the ratings before it.  A driver's best place counts
    in a race; results without a place, driver or race date are left out.
    """
    spark = results.sparkSession
    checkpoint_root(spark)
    entries = (results.join(races.select("raceId", "date"), "raceId").dropna(subset=["driverId", "positionOrder", "date"])
                      .groupBy("date", "raceId", "driverId").agg(F.min("positionOrder").cast("int").alias("place")).checkpoint())
    # One row for each date of the calendar.
    days = entries.groupBy("date").count().orderBy("date").collect()
    blocks, filled = [], block_entries
    for day in days:
        if filled + day["count"] > block_entries:
            blocks.append([day.date, day.date])
            filled = 0
        blocks[-1][1], filled = day.date, filled + day["count"]
    ratings = spark.createDataFrame([], RATINGS)
    for first, last in blocks:
        block = entries.filter(F.col("date").between(first, last)).join(ratings, "driverId", "left").select(
            F.unix_date("date").alias("day"), "raceId", "place", "driverId",
            F.coalesce("rating", F.lit(START)).alias("rating"), F.coalesce("races", F.lit(0)).alias("races"))
        rated = block.repartition(1).sortWithinPartitions("day", "raceId", "driverId").mapInArrow(_rated, RATINGS).checkpoint()
        ratings = ratings.join(rated, "driverId", "left_anti").unionByName(rated).checkpoint()
    return ratings


def driver_elo_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating of every driver after all races, from current results."""
    return driver_ratings_of(current(spark, source_dir, "results"), current(spark, source_dir, "races"))
