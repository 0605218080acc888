"""The championship table, kept current while results stream in.

Each micro-batch changes some results.  What they counted for before is taken off the
totals and what they count for now is added, so a correction may lower a total, or move
points, a win or a whole result to another driver or race.  Only the years that change
are ranked again.

Gold takes a change before silver does and notes which silver version it belongs to.  If a
stop falls between the two, the micro-batch runs again, sees that note and leaves gold as
it is, so no change counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import is_place
from strata.sources.layers import LayerStore, VersionedTable
from strata.streaming.jobs import upsert_stream

RESULTS, CHAMPIONSHIP, KEY = "results", "championship", ["year", "driverId"]
#: Points are summed exactly, so that taking some off leaves no trace.
TOTALS = {"points": "decimal(28,6)", "wins": "bigint", "results": "bigint"}
SCHEMA = ", ".join(["year bigint, driverId bigint", *(f"{c} {t}" for c, t in TOTALS.items()), "place bigint"])


def _summed(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(*KEY).agg(*[F.sum(c).cast(t).alias(c) for c, t in TOTALS.items()], *more)


def _worth(results: DataFrame, times: int) -> DataFrame:
    """What each result adds to its driver's totals, ``times`` that."""
    worth = {"points": F.coalesce("points", F.lit(0.0)), "wins": is_place("position", 1).cast("int"), "results": F.lit(1)}
    return results.filter("driverId IS NOT NULL").select(
        "raceId", "driverId", *[(c.cast(TOTALS[name]) * times).cast(TOTALS[name]).alias(name) for name, c in worth.items()])


def _publish(changes: DataFrame, silver: VersionedTable, races: DataFrame, gold: VersionedTable) -> None:
    """Brings gold to the state that silver will have after ``changes``."""
    gold.create(changes.sparkSession.createDataFrame([], SCHEMA).schema)
    if any((r.source_version or 0) > silver.head() for r in gold.versions() if r.operation == "CHANGE"):
        return
    worth = _worth(changes.filter("NOT gone"), 1).unionByName(_worth(silver.read(of=changes), -1))
    moved = _summed(worth.join(races, "raceId")).filter("points <> 0 OR wins <> 0 OR results <> 0").persist()
    held = gold.read().join(moved.select("year").distinct(), "year", "left_semi")
    totals = _summed(held.withColumn("moved", F.lit(False)).unionByName(moved.withColumn("moved", F.lit(True)), allowMissingColumns=True),
                     F.max("place").alias("before"), F.bool_or("moved").alias("moved"))
    # Drivers without a result left come last, so they take no place from others.
    place = F.rank().over(Window.partitionBy("year").orderBy("gone", F.desc("points"))).cast("bigint")
    ranked = totals.withColumn("gone", F.col("results") <= 0).withColumn("place", F.when(~F.col("gone"), place))
    new = ranked.filter("moved OR place <> before").select(*gold.schema.names, "gone")
    gold.apply_changes(new, "gone", source_version=silver.head() + 1)
    moved.unpersist()


def keep_championship(stream: DataFrame, races: DataFrame, store: LayerStore, out: str) -> DataFrame:
    """Keeps ``gold.championship`` current from a stream of results and returns it:
    points, wins and place of every driver in every year.

    A result counts with its row from the newest extract that holds just one for it, and
    as a win if its position reads 1.  ``races`` gives each race's year, once; results of
    other races do not count.  A race must not change its year between runs.  Drivers with
    equal points share a place.
    """
    gold = store.table("gold", CHAMPIONSHIP, KEY)
    # Every micro-batch needs the years, which may take a while to find.
    years = races.select("raceId", "year").persist()
    upsert_stream(stream, store, RESULTS, ["resultId"], out, before=lambda changes, silver: _publish(changes, silver, years, gold))
    years.unpersist()
    if not gold.exists():
        gold.create(stream.sparkSession.createDataFrame([], SCHEMA).schema)
    if not gold.versions()[-1].snapshot:
        gold.overwrite(gold.read())
    return gold.read().select(*KEY, F.col("points").cast("double").alias("points"), "wins", "place")
