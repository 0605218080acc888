"""Learned models over race entries: podium chance and retirement risk.

Features are built with joins and aggregates (grid slot, qualifying place,
and the constructor's and driver's rates in the previous season), and a
logistic regression is fitted with Spark ML, which trains by distributed
gradient aggregation.  Seasons before ``train_until`` train the model;
every entry gets a predicted probability and its split, so later seasons
measure held-out quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import integer_text
from strata.plans.racing import current

TRAIN_UNTIL = 2015


def _previous_season_rate(entries: DataFrame, by: str, label: str, name: str) -> DataFrame:
    rates = entries.groupBy(by, "year").agg(F.avg(F.col(label).cast("double")).alias(name))
    return rates.withColumn("year", F.col("year") + 1)


def _fit_and_score(entries: DataFrame, features: list[str], label: str,
                   train_until: int) -> DataFrame:
    filled = entries.fillna(0.0, subset=features)
    assembler = VectorAssembler(inputCols=features, outputCol="__features")
    model = LogisticRegression(featuresCol="__features", labelCol=label,
                               probabilityCol="__probability", maxIter=50, regParam=0.01)
    train = filled.filter(F.col("year") < train_until)
    fitted = Pipeline(stages=[assembler, model]).fit(train)
    scored = fitted.transform(filled)
    return scored.select(
        "resultId", "raceId", "driverId", "year",
        *features, F.col(label).cast("int").alias(label),
        vector_to_array("__probability")[1].alias("probability"),
        F.when(F.col("year") < train_until, F.lit("train")).otherwise(F.lit("test"))
         .alias("split"))


def podium_chance(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                  train_until: int = TRAIN_UNTIL) -> DataFrame:
    """Probability that an entry finishes in the top three."""
    place = integer_text("position")
    quali = qualifying.groupBy("raceId", "driverId").agg(
        F.min("position").cast("double").alias("quali_position"))
    entries = (results.join(races.select("raceId", "year"), "raceId")
                      .select("resultId", "raceId", "driverId", "constructorId", "year",
                              F.col("grid").cast("double").alias("grid"),
                              F.coalesce(place.between(1, 3), F.lit(False)).alias("podium"))
                      .join(quali, ["raceId", "driverId"], "left"))
    entries = (entries
               .join(_previous_season_rate(entries, "constructorId", "podium", "team_rate"),
                     ["constructorId", "year"], "left")
               .join(_previous_season_rate(entries, "driverId", "podium", "driver_rate"),
                     ["driverId", "year"], "left")
               .withColumn("pit_lane_start", (F.col("grid") == 0).cast("double"))
               .withColumn("has_quali", F.col("quali_position").isNotNull().cast("double")))
    features = ["grid", "pit_lane_start", "quali_position", "has_quali", "team_rate",
                "driver_rate"]
    return _fit_and_score(entries.withColumn("podium", F.col("podium").cast("double")),
                          features, "podium", train_until)


#: Finish statuses of entries that did not start, and of starters that did not retire.
NEVER_STARTED = ["Withdrew", "Did not qualify", "Did not prequalify"]
NOT_RETIRED = ["Disqualified", "Excluded", "Not classified"]


def retirement_risk(results: DataFrame, statuses: DataFrame, races: DataFrame,
                    train_until: int = TRAIN_UNTIL) -> DataFrame:
    """Probability that an entry retires: it started, and its status is neither
    finished, lapped nor a steward's decision.  Entries that never started are
    left out."""
    status = F.col("status")
    retired = ~((status == "Finished") | status.startswith("+") | status.isin(NOT_RETIRED))
    entries = (results.join(races.select("raceId", "year"), "raceId")
                      .join(statuses.select("statusId", "status"), "statusId")
                      .filter(~status.isin(NEVER_STARTED))
                      .select("resultId", "raceId", "driverId", "constructorId", "year",
                              F.col("grid").cast("double").alias("grid"),
                              retired.cast("double").alias("retired")))
    entries = (entries
               .join(_previous_season_rate(entries, "constructorId", "retired", "team_rate"),
                     ["constructorId", "year"], "left")
               .join(_previous_season_rate(entries, "driverId", "retired", "driver_rate"),
                     ["driverId", "year"], "left")
               .withColumn("era", ((F.col("year") - 1950) / 10.0).cast("double")))
    features = ["grid", "team_rate", "driver_rate", "era"]
    return _fit_and_score(entries, features, "retired", train_until)


def podium_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Podium probability of every current result."""
    return podium_chance(current(spark, source_dir, "results"),
                         current(spark, source_dir, "qualifying"),
                         current(spark, source_dir, "races"))


def retirement_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retirement probability of every current result."""
    return retirement_risk(current(spark, source_dir, "results"),
                           current(spark, source_dir, "finish_status"),
                           current(spark, source_dir, "races"))
