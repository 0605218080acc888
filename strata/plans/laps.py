"""Lap, pit-stop and qualifying-time analytics.

Lap times are the largest table, so every builder aggregates per
(race, driver) or per race before any join, and per-circuit extremes use
partial aggregates joined back instead of windows over a busy circuit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import integer_text, lap_time_ms, lap_time_text
from strata.operators.current import latest_batch as newest_batch_rows
from strata.operators.current import latest_per_key as newest_per_key
from strata.operators.ranking import exact_median, rows_at_group_max
from strata.plans.racing import current
from strata.sources.landing import landing

LAP_KEY = ["raceId", "driverId", "lap"]


def laps_led_of(laps: DataFrame) -> DataFrame:
    return (laps.filter(F.col("position") == 1)
                .groupBy("raceId", "driverId")
                .agg(F.count(F.lit(1)).alias("laps_led"),
                     F.min("lap").alias("first_led"), F.max("lap").alias("last_led")))


def position_changes_of(laps: DataFrame) -> DataFrame:
    """Lap-to-lap position changes per driver and race; a gap in lap numbers
    breaks the comparison.  One (race, driver) holds a race's laps, a bound
    set by the race length, not by the data."""
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    step = (laps.withColumn("__prev_lap", prev_lap).withColumn("__prev_pos", prev_pos)
                .withColumn("__d", F.when(F.col("__prev_lap") == F.col("lap") - 1,
                                          F.col("position") - F.col("__prev_pos"))))
    return step.groupBy("raceId", "driverId").agg(
        F.count_if(F.col("__d") != 0).alias("changes"),
        F.coalesce(F.sum(F.when(F.col("__d") < 0, -F.col("__d"))), F.lit(0))
         .cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("__d") > 0, F.col("__d"))), F.lit(0))
         .cast("bigint").alias("places_lost"))


def fastest_lap_per_race_of(laps: DataFrame) -> DataFrame:
    """The lap(s) with the least time of each race, by a window that holds one race."""
    least = F.min("milliseconds").over(Window.partitionBy("raceId"))
    return (laps.select("raceId", "driverId", "lap", "milliseconds", "time", least.alias("__least"))
                .filter(F.col("milliseconds") == F.col("__least")).drop("__least"))


def circuit_lap_records_of(laps: DataFrame, races: DataFrame) -> DataFrame:
    placed = (laps.filter(F.col("milliseconds").isNotNull())
                  .join(races.select("raceId", "circuitId"), "raceId"))
    best = rows_at_group_max(placed, ["circuitId"], "milliseconds", minimum=True)
    return best.select("circuitId", "raceId", "driverId", "lap", "milliseconds")


def lap_time_quantiles_of(laps: DataFrame, races: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap per circuit from mergeable
    quantile sketches (rank error about n / accuracy)."""
    placed = laps.join(races.select("raceId", "circuitId"), "raceId")
    return (placed.groupBy("circuitId")
                  .agg(F.count(F.lit(1)).alias("laps"),
                       F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("__q"))
                  .select("circuitId", "laps", F.col("__q")[0].cast("int").alias("p50_ms"),
                          F.col("__q")[1].cast("int").alias("p90_ms")))


def lap_time_stats_of(laps: DataFrame) -> DataFrame:
    return (laps.groupBy("raceId", "driverId")
                .agg(F.count(F.lit(1)).alias("laps"),
                     F.min("milliseconds").alias("best_ms"),
                     F.avg("milliseconds").alias("mean_ms"),
                     F.sum("milliseconds").cast("bigint").alias("total_ms")))


def lap_time_text_check_of(laps: DataFrame) -> DataFrame:
    expected = lap_time_text("milliseconds")
    return laps.filter(~F.col("time").eqNullSafe(expected))


def pit_stop_summary_of(stops: DataFrame) -> DataFrame:
    return (stops.groupBy("raceId", "driverId")
                 .agg(F.count(F.lit(1)).alias("stops"),
                      F.sum("milliseconds").cast("bigint").alias("total_ms"),
                      F.max("milliseconds").alias("longest_ms"),
                      F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap")))


def team_pit_stop_median_of(stops: DataFrame, results: DataFrame,
                            races: DataFrame) -> DataFrame:
    """Exact median stop time per (season, constructor); a stop counts for
    every distinct constructor of the driver's current results in the race."""
    teams = results.select("raceId", "driverId", "constructorId").distinct()
    placed = (stops.join(teams, ["raceId", "driverId"])
                   .join(races.select("raceId", "year"), "raceId")
                   .filter(F.col("constructorId").isNotNull()))
    counts = placed.groupBy("year", "constructorId").agg(F.count(F.lit(1)).alias("stops"))
    medians = exact_median(placed, ["year", "constructorId"], "milliseconds",
                           name="median_ms", count_name="__n").drop("__n")
    return (counts.join(medians, ["year", "constructorId"], "left")
                  .select("year", "constructorId", "stops", "median_ms"))


def stints_of(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Stints between pit stops as lap ranges, per driver and race with stops
    and a current result.  A (race, driver) holds a handful of stops."""
    laps_run = results.groupBy("raceId", "driverId").agg(F.max("laps").alias("__L"))
    stop_laps = stops.select("raceId", "driverId", "lap").distinct()
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    bounded = (stop_laps.withColumn("stint", F.row_number().over(w))
                        .withColumn("first_lap",
                                    F.coalesce(F.lag("lap").over(w) + 1, F.lit(1)))
                        .withColumnRenamed("lap", "last_lap")
                        .join(laps_run, ["raceId", "driverId"]))
    closing = (bounded.groupBy("raceId", "driverId", "__L")
                      .agg(F.max("stint").alias("__n"), F.max("last_lap").alias("__last"))
                      .filter(F.col("__L") > F.col("__last"))
                      .select("raceId", "driverId", (F.col("__n") + 1).alias("stint"),
                              (F.col("__last") + 1).alias("first_lap"),
                              F.col("__L").alias("last_lap")))
    stints = bounded.select("raceId", "driverId", "stint", "first_lap", "last_lap") \
                    .unionByName(closing)
    return stints.select("raceId", "driverId", F.col("stint").cast("int").alias("stint"),
                         F.col("first_lap").cast("int").alias("first_lap"),
                         F.col("last_lap").cast("int").alias("last_lap"),
                         (F.col("last_lap") - F.col("first_lap") + 1).cast("int").alias("laps"))


def stint_pace_of(stops: DataFrame, results: DataFrame, laps: DataFrame) -> DataFrame:
    """Least-squares slope of lap time on lap number inside each stint, over
    its laps except the first, the last and lap 1.  Laps meet their stint by
    an equi-join on (race, driver) and a range filter; a (race, driver) has
    only a few stints, so the join stays linear."""
    stints = stints_of(stops, results)
    inner = (laps.join(stints, ["raceId", "driverId"])
                 .filter((F.col("lap") > F.col("first_lap")) & (F.col("lap") < F.col("last_lap"))
                         & (F.col("lap") != 1)))
    fits = (inner.groupBy("raceId", "driverId", "stint")
                 .agg(F.count(F.lit(1)).alias("laps_used"),
                      F.regr_slope(F.col("milliseconds").cast("double"),
                                   F.col("lap").cast("double")).alias("slope_ms_per_lap")))
    return (stints.select("raceId", "driverId", "stint")
                  .join(fits, ["raceId", "driverId", "stint"], "left")
                  .select("raceId", "driverId", "stint",
                          F.coalesce("laps_used", F.lit(0)).cast("bigint").alias("laps_used"),
                          F.when(F.col("laps_used") >= 2, F.col("slope_ms_per_lap"))
                           .alias("slope_ms_per_lap")))


def qualifying_gap_of(qualifying: DataFrame) -> DataFrame:
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    timed = (qualifying.select("qualifyId", "raceId", "driverId", best.alias("best_ms"))
                       .filter(F.col("best_ms").isNotNull()))
    pole = timed.groupBy("raceId").agg(F.min("best_ms").alias("__pole"))
    return (timed.join(pole, "raceId")
                 .select("qualifyId", "raceId", "driverId", "best_ms",
                         (F.col("best_ms") - F.col("__pole")).alias("gap_ms")))


def result_lap_consistency_of(results: DataFrame, laps: DataFrame) -> DataFrame:
    timed = (laps.groupBy("raceId", "driverId")
                 .agg(F.count(F.lit(1)).alias("timed_laps"),
                      F.sum("milliseconds").cast("bigint").alias("timed_ms")))
    result_ms = integer_text("milliseconds", "bigint")
    joined = (results.select("resultId", "raceId", "driverId", "laps",
                             result_ms.alias("result_ms"))
                     .join(timed, ["raceId", "driverId"]))
    bad = (F.col("laps") != F.col("timed_laps")) | \
          (F.col("result_ms").isNotNull() & (F.col("result_ms") != F.col("timed_ms")))
    return joined.filter(F.coalesce(bad, F.lit(False))).select(
        "resultId", "raceId", "driverId", "laps", "timed_laps", "result_ms", "timed_ms")


def race_gap_by_lap_of(laps: DataFrame) -> DataFrame:
    """Elapsed time of every driver after each lap, and the gaps to the leader and to
    the next car ahead after the same number of laps.

    A driver's laps count up to the first one missing.  Equal times share both gaps.
    """
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    elapsed = F.sum(F.col("milliseconds").cast("bigint")).over(by_lap)
    unbroken = (laps.filter(F.col("lap") >= 1)
                    .select("raceId", "driverId", "lap", F.row_number().over(by_lap).alias("__n"), elapsed.alias("elapsed_ms"))
                    .filter(F.col("__n") == F.col("lap")))
    field = Window.partitionBy("raceId", "lap").orderBy("elapsed_ms")
    ahead = F.max("elapsed_ms").over(field.rangeBetween(Window.unboundedPreceding, -1))
    return unbroken.select("raceId", "driverId", "lap", "elapsed_ms",
                           (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_ms"),
                           (F.col("elapsed_ms") - ahead).alias("ahead_ms"))


# jobs ------------------------------------------------------------------------

def overtakes_of(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """How often each driver passed each other one on track, and in how many races.

    A pass is a place behind on one lap and ahead on the next, with neither driver in the
    pits on those laps.  Races without a recorded stop are left out.  Cars are compared
    within one lap of one race, which holds no more than a starting grid.  All steps up to
    the passes of a race go by race, so laps that lie together by race are not shuffled.
    """
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    in_pits = lambda lap: F.struct("driverId", lap.cast("bigint").alias("lap"))
    known = F.col("driverId").isNotNull() & F.col("lap").isNotNull()
    pits = stops.groupBy("raceId").agg(F.flatten(F.collect_list(
        F.when(known, F.array(in_pits(F.col("lap")), in_pits(F.col("lap") + 1))))).alias("pits"))
    moves = (laps.select("raceId", "driverId", "lap", F.lag("lap").over(by_lap).alias("last_lap"),
                         F.lag("position").over(by_lap).alias("before"), F.col("position").alias("after"))
                 .filter("last_lap = lap - 1")
                 .join(pits, "raceId").filter(~F.array_contains("pits", in_pits(F.col("lap")))))
    field = moves.groupBy("raceId", "lap").agg(F.collect_list(F.struct("driverId", "before", "after")).alias("field"))
    return (field.select("raceId", "field", F.inline("field"))
                 .select("raceId", "driverId", "before", "after", F.explode("field").alias("rival"))
                 .filter("before > rival.before AND after < rival.after")
                 .groupBy("driverId", F.col("rival.driverId").alias("overtaken"), "raceId").agg(F.count(F.lit(1)).alias("passes"))
                 .groupBy("driverId", "overtaken").agg(F.sum("passes").alias("overtakes"), F.count(F.lit(1)).alias("races")))


def laps_led(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laps led per driver and race."""
    return laps_led_of(current(spark, source_dir, "lap_times"))


def position_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap-to-lap running position changes per driver and race."""
    return position_changes_of(current(spark, source_dir, "lap_times"))


def fastest_lap_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest timed lap(s) of every race."""
    return fastest_lap_per_race_of(current(spark, source_dir, "lap_times"))


def circuit_lap_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest lap(s) ever timed at each circuit."""
    return circuit_lap_records_of(current(spark, source_dir, "lap_times"),
                                  current(spark, source_dir, "races"))


def lap_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit."""
    return lap_time_quantiles_of(current(spark, source_dir, "lap_times"),
                                 current(spark, source_dir, "races"))


def lap_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap count, best, mean and total time per driver and race."""
    return lap_time_stats_of(current(spark, source_dir, "lap_times"))


def lap_time_text_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap rows whose time text disagrees with their milliseconds."""
    return lap_time_text_check_of(landing(spark, source_dir)["lap_times"])


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops, total and longest stationary time per driver and race."""
    return pit_stop_summary_of(current(spark, source_dir, "pit_stops"))


def team_pit_stop_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median pit-stop time per constructor and season."""
    return team_pit_stop_median_of(current(spark, source_dir, "pit_stops"),
                                   current(spark, source_dir, "results"),
                                   current(spark, source_dir, "races"))


def stint_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints between pit stops as lap ranges."""
    return stints_of(current(spark, source_dir, "pit_stops"),
                     current(spark, source_dir, "results"))


def stint_pace_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap-time slope inside each stint."""
    return stint_pace_of(current(spark, source_dir, "pit_stops"),
                         current(spark, source_dir, "results"),
                         current(spark, source_dir, "lap_times"))


def qualifying_gap_to_pole(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best session time and gap to the fastest of the race per qualifier."""
    return qualifying_gap_of(current(spark, source_dir, "qualifying"))


def result_lap_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results whose lap count or time disagrees with their timed laps."""
    return result_lap_consistency_of(current(spark, source_dir, "results"),
                                     current(spark, source_dir, "lap_times"))


def latest_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lap_times row of the newest extract."""
    return newest_batch_rows(landing(spark, source_dir)["lap_times"])


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row of every lap key across all extracts."""
    return newest_per_key(landing(spark, source_dir)["lap_times"], LAP_KEY)


def race_gap_by_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The race trace: elapsed times and gaps after every lap."""
    return race_gap_by_lap_of(current(spark, source_dir, "lap_times"))


def on_track_overtakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who overtook whom on track, and how often, over all current laps."""
    return overtakes_of(current(spark, source_dir, "lap_times"), current(spark, source_dir, "pit_stops"))
