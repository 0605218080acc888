"""What was known at each point of a season: standings after every race, and features
of race entries that leak nothing of the race itself.

Histories are first reduced to one row per day, of which a calendar has few however
many races a day holds, so the windows over them stay small for a driver with a tenth of
all results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_place
from strata.plans.racing import current
from strata.sources.landing import landing

#: Points are summed exactly, so that equal totals tie whatever the order of the races.
EXACT_POINTS = "decimal(28,6)"


def _before(days: DataFrame, group: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """``days``, one row for each group and date, with ``totals`` over the group's
    earlier dates."""
    earlier = Window.partitionBy(*group).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*group, "date", *[c.over(earlier).alias(name) for name, c in totals.items()])


def race_entry_features_of(results: DataFrame, races: DataFrame, recent: int = 5) -> DataFrame:
    """One row per result in a known race: the driver's earlier races, those at this
    circuit, days since the last one, mean place over the ``recent`` last ones, and the
    team's points so far this year.

    Only races of earlier dates count.  Several results of a driver in one race count as
    one, with the best place.
    """
    entries = results.select("resultId", "raceId", "driverId", "constructorId", "positionOrder", "points").join(
        races.select("raceId", "year", "date", "round", "circuitId"), "raceId")
    starts = entries.groupBy("driverId", "raceId", "date", "round", "circuitId").agg(F.min("positionOrder").alias("place"))

    one = F.lit(1)
    latest = Window.partitionBy("driverId", "date").orderBy(F.desc("round"), F.desc("raceId"))
    last_of_day = (starts.withColumn("back", F.row_number().over(latest)).filter(F.col("back") <= recent)
                         .groupBy("driverId", "date").agg(F.sort_array(F.collect_list(F.struct("back", "place"))).alias("last")))
    days = starts.groupBy("driverId", "date").agg(F.count(one).alias("n")).join(last_of_day, ["driverId", "date"])
    # The latest days hold the latest races; each brings no more than could be needed.
    by_day = Window.partitionBy("driverId").orderBy("date")
    form = F.slice(F.flatten(F.reverse(F.collect_list("last").over(by_day.rowsBetween(-recent, -1)))), 1, recent)
    driver = days.select(
        "driverId", "date", F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("starts"),
        F.date_diff("date", F.lag("date").over(by_day)).alias("days_since"), form.alias("form"))
    driver = driver.withColumn("form", F.when(F.size("form") > 0, F.aggregate(
        "form", F.lit(0.0), lambda total, race: total + race["place"]) / F.size("form")))

    circuit = _before(starts.groupBy("driverId", "circuitId", "date").agg(F.count(one).alias("n")),
                      ["driverId", "circuitId"], {"circuit_starts": F.sum("n")})
    team = _before(entries.groupBy("constructorId", "year", "date").agg(F.sum(F.col("points").cast(EXACT_POINTS)).alias("n")),
                   ["constructorId", "year"], {"team_points": F.sum("n")})
    return (entries.join(driver, ["driverId", "date"]).join(circuit, ["driverId", "circuitId", "date"])
                   .join(team, ["constructorId", "year", "date"], "left")
                   .select("resultId", "raceId", "driverId", "starts", F.coalesce("circuit_starts", F.lit(0)).alias("circuit_starts"),
                           "days_since", "form", F.coalesce(F.col("team_points").cast("double"), F.lit(0.0)).alias("team_points")))


def _higher(totals: DataFrame, races: int) -> DataFrame:
    """(raceId, driverId, ahead): how many drivers of the year had more points after it.

    ``totals`` has a driver's total ``before`` and ``after`` the race numbered ``at`` from
    0 in its year.  The races up to one are split into runs whose lengths are different
    powers of two, and each run is its own group: sorted by points, a running sum gives
    how many drivers rose above a total in it, less those who had been above already.  So
    a total meets few groups, and drivers who did not take part need no row for the race.
    """
    spread = totals.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max(1, races.bit_length()) - 1))))
    moves = spread.withColumn("run", F.expr("shiftright(at, level)")).filter("run % 2 = 0")
    rose, left = (moves.select("year", "level", "run", F.col(c).alias("points"), F.lit(n).alias("moved")) for c, n in (("after", 1), ("before", -1)))
    asked = spread.withColumn("run", F.expr("shiftright(at + 1, level) - 1")).filter("run % 2 = 0").select(
        "year", "level", "run", F.col("after").alias("points"), F.lit(0).alias("moved"), "raceId", "driverId")
    # At equal points the total comes first, so that it meets only those above it.
    above = Window.partitionBy("year", "level", "run").orderBy(F.desc("points"), F.abs("moved")).rowsBetween(Window.unboundedPreceding, 0)
    return (asked.unionByName(rose.unionByName(left), allowMissingColumns=True).withColumn("above", F.sum("moved").over(above))
                 .filter("raceId IS NOT NULL").groupBy("raceId", "driverId").agg(F.sum("above").alias("ahead")))


def driver_standings_of(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins and place in the year's championship after each race, for every
    driver who took part in it.  Ties share a place; drivers without a result yet have no
    points."""
    in_year = Window.partitionBy("year").orderBy("date", "round", "raceId")
    numbered = races.select("raceId", "year", (F.row_number().over(in_year) - 1).alias("at"))
    scored = (results.groupBy("raceId", "driverId")
                     .agg(F.coalesce(F.sum(F.col("points").cast(EXACT_POINTS)), F.lit(0).cast(EXACT_POINTS)).alias("scored"),
                          F.count_if(is_place("position", 1)).alias("won"))
                     .join(numbered, "raceId"))
    so_far = Window.partitionBy("year", "driverId").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = scored.select("raceId", "driverId", "year", "at", F.sum("won").over(so_far).alias("cum_wins"),
                           F.sum("scored").over(so_far).cast(EXACT_POINTS).alias("after"), "scored")
    totals = totals.withColumn("before", (F.col("after") - F.col("scored")).cast(EXACT_POINTS))
    most = races.groupBy("year").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    # Below zero, all who have not raced yet are ahead too.
    drivers = totals.groupBy("year").agg(F.countDistinct("driverId").alias("drivers"))
    return (totals.join(_higher(totals, most), ["raceId", "driverId"]).join(drivers, "year")
                  .select("raceId", "driverId", "year", F.col("after").cast("double").alias("cum_points"), "cum_wins",
                          (1 + F.col("ahead") + F.when(F.col("after") < 0, F.col("drivers")).otherwise(0)).alias("place")))


def championship_changes_of(results: DataFrame, races: DataFrame) -> DataFrame:
    """What each extract did to the season totals it touched: points of results that were
    new in it, points that corrections of earlier results added or took away, and the total
    after it.

    ``results`` holds every delivered row.  An extract with two different rows for one
    result says nothing about that result; one for an unknown race counts nowhere.
    """
    by_result = Window.partitionBy("resultId").orderBy("extract_ts")
    versions = (results.repartition("resultId").dropDuplicates()
                       .withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("resultId", "extract_ts"))).filter("rows = 1")
                       .select("raceId", "driverId", "extract_ts", F.lead("extract_ts").over(by_result).alias("replaced"),
                               F.lag("extract_ts").over(by_result).isNull().alias("is_new"),
                               F.coalesce(F.col("points").cast(EXACT_POINTS), F.lit(0).cast(EXACT_POINTS)).alias("points"))
                       .join(races.select("raceId", "year"), "raceId"))
    none = F.lit(0).cast(EXACT_POINTS)
    points, is_new = F.col("points"), F.col("is_new")
    began = versions.select("extract_ts", "year", "driverId", F.when(is_new, points).otherwise(none).alias("new"),
                            F.when(is_new, none).otherwise(points).alias("corrected"))
    ended = versions.filter("replaced IS NOT NULL").select(
        F.col("replaced").alias("extract_ts"), "year", "driverId", none.alias("new"), (-points).alias("corrected"))
    changes = began.unionByName(ended).groupBy("extract_ts", "year", "driverId").agg(
        F.sum("new").alias("new"), F.sum("corrected").alias("corrected"))
    # One row for each extract at most.
    so_far = Window.partitionBy("year", "driverId").orderBy("extract_ts").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("extract_ts", "year", "driverId", F.col("new").cast("double").alias("new_points"),
                          F.col("corrected").cast("double").alias("corrected_points"),
                          F.sum(F.col("new") + F.col("corrected")).over(so_far).cast("double").alias("points"))


def race_entry_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current result with what was known before its race: a training table."""
    return race_entry_features_of(current(spark, source_dir, "results"), current(spark, source_dir, "races"))


def driver_standings_by_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """The championship after every race, for the drivers who took part."""
    return driver_standings_of(current(spark, source_dir, "results"), current(spark, source_dir, "races"))


def championship_publication_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each extract changed every driver's published season total."""
    return championship_changes_of(landing(spark, source_dir)["results"], current(spark, source_dir, "races"))
