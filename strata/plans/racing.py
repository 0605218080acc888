"""Race and season analytics over current results, races and qualifying.

Each builder takes current tables as DataFrames; each job reads a landing
zone, reduces every input to its current rows and calls the builder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import integer_text, is_place
from strata.operators.current import current_rows
from strata.operators.ordering import with_ordinal
from strata.operators.ranking import rows_at_group_max, top_k_with_ties
from strata.sources.landing import landing

CURRENT_KEYS = {
    "results": ["resultId"], "sprint_results": ["resultId"], "races": ["raceId"],
    "drivers": ["driverId"], "qualifying": ["qualifyId"], "circuits": ["circuitId"],
    "constructors": ["constructorId"], "finish_status": ["statusId"],
    "seasons": ["year"], "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
}

# Tables in which a race has no more rows than its starting grid has laps or stops.
BY_RACE = ("lap_times", "pit_stops")


def current(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Current rows of a landing table under its natural key; those of the tables in
    ``BY_RACE`` lie together by race."""
    return current_rows(landing(spark, source_dir)[table], CURRENT_KEYS[table],
                        near=["raceId"] if table in BY_RACE else [])


# builders --------------------------------------------------------------------

def positions_gained_of(results: DataFrame) -> DataFrame:
    place = integer_text("position")
    return (results.filter((F.col("grid") > 0) & place.isNotNull())
                   .select("resultId", "raceId", "driverId", "grid", place.alias("place"))
                   .withColumn("gained", F.col("grid") - F.col("place")))


def retirement_reasons_of(results: DataFrame, races: DataFrame,
                          statuses: DataFrame) -> DataFrame:
    counted = (results.join(races.select("raceId", "year"), "raceId")
                      .groupBy("year", "statusId").agg(F.count(F.lit(1)).alias("results")))
    status = F.col("status")
    return (counted.join(statuses.select("statusId", "status"), "statusId")
                   .select("year", "statusId", "status", "results",
                           ((status == "Finished") | status.startswith("+")).alias("finished")))


def race_winner_margin_of(results: DataFrame) -> DataFrame:
    """Winner (positionOrder 1) and runner-up (2) of every race with a winner.
    Should a race hold two results at one place, the lower resultId counts."""
    order = F.col("positionOrder")
    entry = F.struct(F.col("driverId").alias("d"),
                     integer_text("milliseconds", "bigint").alias("ms"))
    per_race = (results.filter(order.isin(1, 2))
                       .groupBy("raceId")
                       .agg(F.min_by(F.when(order == 1, entry),
                                     F.when(order == 1, F.col("resultId"))).alias("w"),
                            F.min_by(F.when(order == 2, entry),
                                     F.when(order == 2, F.col("resultId"))).alias("r")))
    return (per_race.filter(F.col("w").isNotNull())
                    .select("raceId", F.col("w.d").alias("winner"),
                            F.col("r.d").alias("runner_up"),
                            (F.col("r.ms") - F.col("w.ms")).alias("margin_ms")))


def hat_tricks_of(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    poles = qualifying.filter(F.col("position") == 1).select("raceId", "driverId").distinct()
    wins = (results.filter(is_place("position", 1) & is_place("rank", 1))
                   .select("raceId", "driverId").distinct())
    return poles.join(wins, ["raceId", "driverId"])


def grand_slams_of(results: DataFrame, qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Hat tricks where the driver led every lap number timed in the race.
    Only the laps of hat-trick races are read past the join."""
    tricks = hat_tricks_of(results, qualifying)
    race_laps = laps.join(tricks.select("raceId").distinct(), "raceId", "left_semi")
    per_race = race_laps.groupBy("raceId").agg(F.countDistinct("lap").alias("__laps"))
    led = (race_laps.filter(F.col("position") == 1)
                    .groupBy("raceId", "driverId").agg(F.countDistinct("lap").alias("__led")))
    return (tricks.join(led, ["raceId", "driverId"]).join(per_race, "raceId")
                  .filter((F.col("__laps") > 0) & (F.col("__led") == F.col("__laps")))
                  .select("raceId", "driverId"))


def circuit_most_wins_of(results: DataFrame, races: DataFrame) -> DataFrame:
    wins = (results.filter(is_place("position", 1))
                   .join(races.select("raceId", "circuitId"), "raceId")
                   .groupBy("circuitId", "driverId").agg(F.count(F.lit(1)).alias("wins")))
    return rows_at_group_max(wins, ["circuitId"], "wins")


def driver_season_points_of(results: DataFrame, races: DataFrame) -> DataFrame:
    return (results.join(races.select("raceId", "year"), "raceId")
                   .groupBy("year", "driverId")
                   .agg(F.sum("points").alias("points"),
                        F.countDistinct("raceId").alias("races"),
                        F.count_if(is_place("position", 1)).alias("wins")))


def constructor_season_points_of(results: DataFrame, races: DataFrame) -> DataFrame:
    return (results.join(races.select("raceId", "year"), "raceId")
                   .groupBy("year", "constructorId")
                   .agg(F.sum("points").alias("points"),
                        F.count(F.lit(1)).alias("results"),
                        F.countDistinct("raceId").alias("races")))


def season_points_of(results: DataFrame, races: DataFrame) -> DataFrame:
    return (results.join(races.select("raceId", "year"), "raceId")
                   .groupBy("year", "driverId").agg(F.sum("points").alias("points")))


def season_champions_of(results: DataFrame, races: DataFrame) -> DataFrame:
    return rows_at_group_max(season_points_of(results, races), ["year"], "points")


def top_drivers_of(results: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    return top_k_with_ties(season_points_of(results, races), ["year"], "points", k,
                           bucket_key=["driverId"])


def win_streaks_of(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per driver, over the races they started
    in (date, round, raceId) order.

    Gaps and islands without a per-driver window: every driver-race gets a
    global ordinal from a range-partitioned sort, winning races a second one;
    within a run of wins both grow together, so their difference names the
    run.  A dominant driver's races are spread over many range partitions.
    """
    starts = (results.groupBy("driverId", "raceId")
                     .agg(F.max(is_place("position", 1).cast("int")).alias("__win"))
                     .join(races.select("raceId", "date", "round"), "raceId"))
    order = [F.col("driverId"), F.col("date"), F.col("round"), F.col("raceId")]
    all_ord = with_ordinal(starts, order, "__all")
    win_ord = with_ordinal(all_ord.filter(F.col("__win") == 1), order, "__wins")
    runs = (win_ord.withColumn("__run", F.col("__all") - F.col("__wins"))
                   .groupBy("driverId", "__run")
                   .agg(F.count(F.lit(1)).alias("longest"),
                        F.min("__all").alias("__start_ord"),
                        F.min_by("raceId", "__all").alias("streak_start"),
                        F.max_by("raceId", "__all").alias("streak_end")))
    best = runs.groupBy("driverId").agg(
        F.max_by(F.struct("longest", "streak_start", "streak_end"),
                 F.struct(F.col("longest"), -F.col("__start_ord"))).alias("b"))
    return best.select("driverId", F.col("b.longest").cast("bigint").alias("longest"),
                       F.col("b.streak_start").alias("streak_start"),
                       F.col("b.streak_end").alias("streak_end"))


def teammate_head_to_head_of(results: DataFrame) -> DataFrame:
    """Shared races and who finished ahead, per constructor and teammate pair.
    Pairs are formed inside one (race, constructor): a handful of cars."""
    best = results.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("po"))
    entries = (results.select("raceId", "constructorId", "driverId").distinct()
                      .join(best, ["raceId", "driverId"]))
    a = entries.alias("a")
    b = entries.alias("b")
    pairs = a.join(b, (F.col("a.raceId") == F.col("b.raceId"))
                   & (F.col("a.constructorId") == F.col("b.constructorId"))
                   & (F.col("a.driverId") < F.col("b.driverId")))
    return (pairs.groupBy(F.col("a.constructorId").alias("constructorId"),
                          F.col("a.driverId").alias("driver_a"),
                          F.col("b.driverId").alias("driver_b"))
                 .agg(F.count(F.lit(1)).alias("races"),
                      F.count_if(F.col("a.po") < F.col("b.po")).alias("a_ahead"),
                      F.count_if(F.col("b.po") < F.col("a.po")).alias("b_ahead")))


def race_calendar_of(races: DataFrame, circuits: DataFrame) -> DataFrame:
    return (races.join(circuits.select("circuitId", "country"), "circuitId")
                 .groupBy("country", "year")
                 .agg(F.count(F.lit(1)).alias("races"),
                      F.countDistinct("circuitId").alias("circuits")))


def approx_drivers_per_circuit_of(results: DataFrame, races: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per circuit (mergeable
    sketches, so a busy circuit is combined map-side)."""
    return (results.join(races.select("raceId", "circuitId"), "raceId")
                   .groupBy("circuitId")
                   .agg(F.approx_count_distinct("driverId", rsd).cast("bigint").alias("drivers")))


# jobs ------------------------------------------------------------------------

def positions_gained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places gained from grid to finish for every classified result."""
    return positions_gained_of(current(spark, source_dir, "results"))


def retirement_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results per season and finishing status, finished told from retired."""
    return retirement_reasons_of(current(spark, source_dir, "results"),
                                 current(spark, source_dir, "races"),
                                 current(spark, source_dir, "finish_status"))


def race_winner_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winner, runner-up and the time between them for every race."""
    return race_winner_margin_of(current(spark, source_dir, "results"))


def hat_tricks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pole, win and fastest lap by one driver in one race."""
    return hat_tricks_of(current(spark, source_dir, "results"),
                         current(spark, source_dir, "qualifying"))


def grand_slams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hat tricks in which the driver also led every timed lap."""
    return grand_slams_of(current(spark, source_dir, "results"),
                          current(spark, source_dir, "qualifying"),
                          current(spark, source_dir, "lap_times"))


def circuit_most_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The driver(s) with most wins at each circuit."""
    return circuit_most_wins_of(current(spark, source_dir, "results"),
                                current(spark, source_dir, "races"))


def driver_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points, races and wins per driver and season."""
    return driver_season_points_of(current(spark, source_dir, "results"),
                                   current(spark, source_dir, "races"))


def constructor_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points, results and races per constructor and season."""
    return constructor_season_points_of(current(spark, source_dir, "results"),
                                        current(spark, source_dir, "races"))


def season_champions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The driver(s) with most points in each season."""
    return season_champions_of(current(spark, source_dir, "results"),
                               current(spark, source_dir, "races"))


def top_drivers_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-scoring drivers of each season, ties at the cut kept."""
    return top_drivers_of(current(spark, source_dir, "results"),
                          current(spark, source_dir, "races"))


def win_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each winner's longest run of consecutive wins."""
    return win_streaks_of(current(spark, source_dir, "results"),
                          current(spark, source_dir, "races"))


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head-to-head record of every teammate pair per constructor."""
    return teammate_head_to_head_of(current(spark, source_dir, "results"))


def race_calendar_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races and distinct circuits per country and season."""
    return race_calendar_of(current(spark, source_dir, "races"),
                            current(spark, source_dir, "circuits"))


def approx_distinct_drivers_per_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct drivers per circuit."""
    return approx_drivers_per_circuit_of(current(spark, source_dir, "results"),
                                         current(spark, source_dir, "races"))
