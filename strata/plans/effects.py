"""The driver's share in finishing places, told apart from the car's.

A place is taken as a mean plus one number for the driver and one for the car (a
constructor in a year), all fitted at once by least squares with a penalty on their size.
The equations of the drivers are solved for the cars' numbers, which leaves one equation
per car.  Those are solved by conjugate gradients: each round joins the cars' numbers to
the results, counted per driver and car, and sums them per driver and back per car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.racing import current
from strata.session import checkpoint_root

CAR = ["constructorId", "year"]
#: What a squared driver or car number costs, against a squared miss of one place.
PENALTY = 10.0


def _passed_on(cells: DataFrame, values: str) -> DataFrame:
    """For each car, ``passed``: what its drivers' numbers add to it, if each driver's number
    is the sum of ``values`` over the driver's cars, divided by the driver's weight."""
    drivers = cells.groupBy("driverId").agg((F.sum(values) / F.first("weight")).alias("number"))
    return (cells.join(drivers, "driverId").groupBy(*CAR)
                 .agg(F.sum(F.col("results") * F.col("number")).alias("passed")))


def driver_car_split_of(results: DataFrame, races: DataFrame, penalty: float = PENALTY,
                        precision: float = 1e-10, max_rounds: int = 500) -> DataFrame:
    """One row per driver and car: their results, the place expected of the driver in an
    average car, and that of the car with an average driver.

    Results without a place or a known race are left out.  Rounds end when the error is
    ``precision`` of the first; ``RuntimeError`` if it is not after ``max_rounds``.
    """
    checkpoint_root(results.sparkSession)
    counted = (results.filter("positionOrder IS NOT NULL").join(races.select("raceId", "year"), "raceId")
                      .groupBy("driverId", *CAR).agg(F.count(F.lit(1)).alias("results"), F.sum("positionOrder").alias("places"))
                      .checkpoint())
    mean = counted.agg(F.coalesce(F.sum("places") / F.sum("results"), F.lit(0.0))).first()[0]
    # A driver has one row per car here, however many results.
    cells = counted.select(
        "driverId", *CAR, "results", (F.col("places") - F.col("results") * mean).alias("excess"),
        (F.sum("results").over(Window.partitionBy("driverId")) + penalty).alias("weight")).checkpoint()

    cars = cells.groupBy(*CAR).agg((F.sum("results") + penalty).alias("own"), F.sum("excess").alias("excess"))
    left = F.col("excess") - F.col("passed")
    cars = cars.join(_passed_on(cells, "excess"), CAR).select(
        *CAR, "own", F.lit(0.0).alias("number"), left.alias("left"), (left / F.col("own")).alias("step")).checkpoint()
    error = F.coalesce(F.sum(F.col("left") * F.col("left") / F.col("own")), F.lit(0.0))
    first = now = cars.agg(error).first()[0]
    for _ in range(max_rounds):
        if now <= first * precision ** 2:
            break
        moved = cells.join(cars.select(*CAR, "step"), CAR).withColumn("moved", F.col("results") * F.col("step"))
        cars = cars.join(_passed_on(moved, "moved"), CAR).withColumn(
            "change", F.col("own") * F.col("step") - F.col("passed")).drop("passed").checkpoint()
        length = now / cars.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        cars = cars.select(*CAR, "own", "step", (F.col("number") + length * F.col("step")).alias("number"),
                           (F.col("left") - length * F.col("change")).alias("left"))
        before, now = now, cars.agg(error).first()[0]
        cars = cars.withColumn("step", F.col("left") / F.col("own") + now / before * F.col("step"))
    else:
        raise RuntimeError(f"places are not split after {max_rounds} rounds")

    fitted = cells.join(cars.select(*CAR, "number"), CAR)
    drivers = fitted.groupBy("driverId").agg(
        (F.sum(F.col("excess") - F.col("results") * F.col("number")) / F.first("weight")).alias("skill"))
    return fitted.join(drivers, "driverId").select(
        "driverId", *CAR, "results", (F.col("skill") + mean).alias("driver_place"), (F.col("number") + mean).alias("car_place"))


def driver_car_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver and car shares in the places of all current results."""
    return driver_car_split_of(current(spark, source_dir, "results"), current(spark, source_dir, "races"))
