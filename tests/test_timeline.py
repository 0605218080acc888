"""Standings, race gaps and entry features against SQL, and on small made-up seasons."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from strata.plans import laps, laps_sql, timeline, timeline_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (timeline.race_entry_features, timeline_sql.RACE_ENTRY_FEATURES_SQL),
    (timeline.driver_standings_by_round, timeline_sql.DRIVER_STANDINGS_SQL),
    (timeline.championship_publication_log, timeline_sql.CHAMPIONSHIP_PUBLICATION_LOG_SQL),
    (laps.race_gap_by_lap, laps_sql.RACE_GAP_BY_LAP_SQL),
]

RACES = "raceId long, year long, date date, round int, circuitId long"
RESULTS = "resultId long, raceId long, driverId long, constructorId long, positionOrder int, position string, points double"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    source = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, source), source, sql)


def made_up_season(seed: int):
    """Races of two years, several on one date; drivers miss some, and points may be taken away."""
    draw = random.Random(seed)
    races = [(i, 2000 + i % 2, dt.date(2000 + i % 2, 3, 1 + draw.randrange(6)), i, i % 3) for i in range(16)]
    results = []
    for race in races:
        for place, driver in enumerate(draw.sample(range(7), draw.randrange(7)), start=1):
            points = draw.choice([0.0, 0.1, 0.2, 0.3, 1.5, 2.0, -1.0])
            results.append((len(results), race[0], driver, driver % 3, place, str(place) if place < 5 else "\\N", points))
    return races, results


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_standings_match_a_walk_through_the_season(spark, seed):
    races, results = made_up_season(seed)
    expected = {}
    for year in (2000, 2001):
        in_order = sorted((r for r in races if r[1] == year), key=lambda r: (r[2], r[3], r[0]))
        ids = {r[0] for r in in_order}
        tenths, wins = ({r[2]: 0 for r in results if r[1] in ids} for _ in range(2))
        for race in in_order:
            here = [r for r in results if r[1] == race[0]]
            for r in here:
                tenths[r[2]] += round(r[6] * 10)
                wins[r[2]] += r[5] == "1"
            for r in here:
                place = 1 + sum(t > tenths[r[2]] for t in tenths.values())
                expected[race[0], r[2]] = (year, tenths[r[2]] / 10, wins[r[2]], place)
    found = timeline.driver_standings_of(spark.createDataFrame(results, RESULTS), spark.createDataFrame(races, RACES))
    assert {(r.raceId, r.driverId): (r.year, r.cum_points, r.cum_wins, r.place) for r in found.collect()} == expected


def test_features_do_not_know_the_race_or_its_day(spark):
    races, results = made_up_season(4)
    races, results = spark.createDataFrame(races, RACES), spark.createDataFrame(results, RESULTS)
    changed = races.filter("raceId = 5").first()
    features = lambda rows: {r.resultId: r for r in timeline.race_entry_features_of(rows, races).collect()}
    here = F.col("raceId") == 5
    before, after = features(results), features(results.withColumn("points", F.when(here, 99.0).otherwise(F.col("points")))
                                                       .withColumn("positionOrder", F.when(here, 50).otherwise(F.col("positionOrder"))))
    date_of = {r.raceId: r.date for r in races.collect()}
    moved = {r.raceId for i, r in before.items() if r != after[i]}
    assert moved and all(date_of[race] > changed.date for race in moved)


def test_race_gaps_with_ties_and_missing_laps(spark):
    # Driver 3 has no lap 2 and driver 4 no lap 1; 1 and 2 are level after lap 2.
    times = [(1, 1, 100), (1, 2, 90), (1, 3, 90), (2, 1, 95), (2, 2, 95), (3, 1, 101), (3, 3, 80), (4, 2, 10), (1, 0, 5)]
    rows = spark.createDataFrame([(7, *t) for t in times], "raceId long, driverId long, lap int, milliseconds int")
    found = {(r.driverId, r.lap): (r.elapsed_ms, r.gap_ms, r.ahead_ms) for r in laps.race_gap_by_lap_of(rows).collect()}
    assert found == {(1, 1): (100, 5, 5), (2, 1): (95, 0, None), (3, 1): (101, 6, 1),
                     (1, 2): (190, 0, None), (2, 2): (190, 0, None), (1, 3): (280, 0, None)}


def test_no_races_and_no_results(spark):
    races, results = spark.createDataFrame([], RACES), spark.createDataFrame([], RESULTS)
    assert timeline.driver_standings_of(results, races).count() == 0
    assert timeline.race_entry_features_of(results, races).count() == 0


def test_publication_log_tells_corrections_from_new_results(spark):
    # Made up for the test: result 1 loses points, then moves to another driver; result 2 comes
    # twice with different points on day 2, which says nothing; race 9 is unknown.
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [(1, 1, 7, 10.0, day(1)), (1, 1, 7, 10.0, day(1)), (1, 1, 7, 6.0, day(2)), (1, 1, 8, 6.0, day(3)),
            (2, 1, 7, 1.0, day(2)), (2, 1, 7, 2.0, day(2)), (2, 1, 7, 3.0, day(3)), (3, 9, 7, 50.0, day(1))]
    results = spark.createDataFrame(rows, "resultId long, raceId long, driverId long, points double, extract_ts timestamp")
    log = timeline.championship_changes_of(results, spark.createDataFrame([(1, 2025)], "raceId long, year long"))
    found = {(r.extract_ts.day, r.driverId): (r.new_points, r.corrected_points, r.points) for r in log.collect()}
    assert found == {(1, 7): (10.0, 0.0, 10.0), (2, 7): (0.0, -4.0, 6.0), (3, 7): (3.0, -6.0, 3.0), (3, 8): (0.0, 6.0, 6.0)}
