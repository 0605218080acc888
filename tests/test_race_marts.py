"""Race marts and the split of places between driver and car."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from strata.plans import effects, race_marts, race_marts_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (race_marts.race_summary_mart, race_marts_sql.RACE_SUMMARY_SQL),
    (race_marts.race_results_mart, race_marts_sql.RACE_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    source = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, source), source, sql)


def test_driver_rows_hold_from_the_day_after_they_came(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    drivers = spark.createDataFrame([(1, day(5), "7", "AAA", "Ana", "Sol"), (1, day(9), "8", "AAB", "Ana", None)],
                                    "driverId long, extract_ts timestamp, number string, code string, forename string, surname string")
    races = spark.createDataFrame([(n, 2025, dt.date(2025, 1, n), "Race", 1) for n in (1, 6, 9, 10)],
                                  "raceId long, year long, date date, name string, circuitId long")
    results = spark.createDataFrame([(race, race, who, 1, 1, "1\n", 2.0) for race in (1, 6, 9, 10) for who in (1, 2) if race < 10 or who == 1],
                                    "resultId long, raceId long, driverId long, constructorId long, statusId long, position string, points double")
    names = lambda key, column: spark.createDataFrame([], f"{key} long, {column} string")
    mart = race_marts.race_results_of(results, races, names("circuitId", "name"), drivers, names("constructorId", "name"), names("statusId", "status"))
    found = {(r.raceId, r.driverId): (r.number, r.driver_name, r.place, r.constructor) for r in mart.collect()}
    assert found == {(1, 1): ("7", "Ana Sol", None, None), (6, 1): ("7", "Ana Sol", None, None), (9, 1): ("7", "Ana Sol", None, None),
                     (10, 1): ("8", None, None, None), **{(n, 2): (None, None, None, None) for n in (1, 6, 9)}}


RESULTS = "raceId long, driverId long, constructorId long, positionOrder int"


def least_squares(rows, penalty):
    """(driver, car) -> (driver place, car place), from the equations written out in full."""
    places = np.array([r[3] for r in rows], float)
    drivers, cars = sorted({r[1] for r in rows}), sorted({(r[2], r[0] % 2) for r in rows})
    design = np.zeros((len(rows), len(drivers) + len(cars)))
    for i, r in enumerate(rows):
        design[i, drivers.index(r[1])] = design[i, len(drivers) + cars.index((r[2], r[0] % 2))] = 1
    found = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (places - places.mean())) + places.mean()
    return {(r[1], r[2], r[0] % 2): (found[drivers.index(r[1])], found[len(drivers) + cars.index((r[2], r[0] % 2))]) for r in rows}


@pytest.mark.parametrize("seed,penalty", [(1, 10.0), (2, 0.5)])
def test_split_equals_least_squares(spark, seed, penalty):
    draw = random.Random(seed)
    # Driver 0 has most results; drivers from 90 on share no car with the others.
    rows = [(race, draw.choice([0, 0, 0, *range(12)]), draw.randrange(5), draw.randrange(1, 20)) for race in range(400)]
    rows += [(race, 90 + race % 3, 9, 3 + race % 3) for race in range(12)]
    races = spark.createDataFrame([(race, race % 2) for race in range(400)], "raceId long, year long")
    split = effects.driver_car_split_of(spark.createDataFrame(rows, RESULTS), races, penalty).collect()
    expected = least_squares(rows, penalty)
    assert sum(r.results for r in split) == len(rows) and len(split) == len(expected)
    for r in split:
        assert (r.driver_place, r.car_place) == pytest.approx(expected[r.driverId, r.constructorId, r.year], abs=1e-7)


def test_split_without_results_or_differences(spark):
    races = spark.createDataFrame([(1, 2025)], "raceId long, year long")
    assert effects.driver_car_split_of(spark.createDataFrame([], RESULTS), races).count() == 0
    level = effects.driver_car_split_of(spark.createDataFrame([(1, 1, 1, 4), (1, 2, 1, 4), (1, 3, 1, None)], RESULTS), races)
    assert {(r.driverId, r.driver_place, r.car_place) for r in level.collect()} == {(1, 4.0, 4.0), (2, 4.0, 4.0)}
