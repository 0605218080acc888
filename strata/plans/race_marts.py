"""Gold marts for analysts and dashboards: one row per race, and one row per race result.

Facts are reduced to one row per race before they meet the races, and names are joined
from tables that do not grow with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import display_name, integer_text
from strata.operators.current import STAMP
from strata.plans.marts import published
from strata.plans.racing import current
from strata.sources.landing import landing


def race_summary_of(races: DataFrame, circuits: DataFrame, results: DataFrame, qualifying: DataFrame,
                    laps: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per race, whether or not anything is known of it: entries and classified
    drivers, winners and pole sitters (all of them, if several), best lap and pit stops."""
    place = integer_text("position")
    drivers = results.groupBy("raceId", "driverId").agg(
        F.count(place).alias("places"), F.count_if(place == 1).alias("wins"))
    field = drivers.groupBy("raceId").agg(
        F.count("driverId").alias("entries"), F.count_if(F.col("places") > 0).alias("classified"),
        F.sort_array(F.collect_list(F.when(F.col("wins") > 0, F.col("driverId")))).alias("winners"))
    poles = (qualifying.filter(F.col("position") == 1).groupBy("raceId")
                       .agg(F.sort_array(F.collect_set("driverId")).alias("pole_sitters")))
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("best_lap_ms"))
    stopped = stops.groupBy("raceId").agg(F.count(F.lit(1)).alias("pit_stops"))
    venues = circuits.select("circuitId", F.col("name").alias("circuit"), "country")

    out = races.select("raceId", "year", "name", "circuitId").join(venues, "circuitId", "left")
    for facts in (field, poles, best, stopped):
        out = out.join(facts, "raceId", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    ids = lambda c: F.coalesce(c, F.array().cast("array<bigint>")).alias(c)
    return out.select("raceId", "year", "name", "circuit", "country", number("entries"), number("classified"),
                      ids("winners"), ids("pole_sitters"), "best_lap_ms", number("pit_stops"))


def driver_versions(drivers: DataFrame) -> DataFrame:
    """Every delivered row of each driver with the time it holds for: after ``since`` up to
    and including ``until``.  NULL means no bound, so the oldest row also holds for earlier times."""
    by_driver = Window.partitionBy("driverId").orderBy(STAMP)
    return (drivers.select("driverId", STAMP, "number", "code", display_name().alias("driver_name")).dropDuplicates(["driverId", STAMP])
                   .withColumn("since", F.when(F.lag(STAMP).over(by_driver).isNotNull(), F.col(STAMP)))
                   .withColumn("until", F.lead(STAMP).over(by_driver)).drop(STAMP))


def race_results_of(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per result of a known race, names filled in.

    ``drivers`` holds every delivered row: the driver's name, number and code are those last
    delivered before the day of the race.  Where a name is unknown, the result stays with NULL.
    """
    venues = circuits.select("circuitId", F.col("name").alias("circuit"))
    events = (races.select("raceId", "year", "date", F.col("name").alias("race"), "circuitId")
                   .join(venues, "circuitId", "left").drop("circuitId"))
    entries = results.select("resultId", "raceId", "driverId", "constructorId", "statusId",
                             integer_text("position").alias("place"), "points").join(events, "raceId")
    people = driver_versions(drivers).withColumnRenamed("driverId", "person")
    day = F.col("date").cast("timestamp")
    held = ((F.col("driverId") == F.col("person")) & (F.col("since").isNull() | (F.col("since") < day))
            & (F.col("until").isNull() | (F.col("until") >= day)))
    return (entries.join(people, held, "left")
                   .join(constructors.select("constructorId", F.col("name").alias("constructor")), "constructorId", "left")
                   .join(statuses.select("statusId", "status"), "statusId", "left")
                   .select("resultId", "raceId", "year", "date", "race", "circuit", "driverId", "driver_name", "number", "code",
                           "constructor", "place", "points", "status"))


def race_summary_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current race for dashboards, published to gold."""
    tables = ["races", "circuits", "results", "qualifying", "lap_times", "pit_stops"]
    return published(race_summary_of(*[current(spark, source_dir, t) for t in tables]), "race_summary")


def race_results_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current result with its names, published to gold."""
    results, races, circuits, constructors, statuses = (
        current(spark, source_dir, t) for t in ["results", "races", "circuits", "constructors", "finish_status"])
    drivers = landing(spark, source_dir)["drivers"]
    return published(race_results_of(results, races, circuits, drivers, constructors, statuses), "race_results")
