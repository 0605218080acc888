"""Driver ratings against a version that goes race by race, on made-up results."""

import datetime as dt
import random

import pytest

from strata.plans import ratings


def race_by_race(entries):
    """Ratings as a plain walk through the calendar; entries are (date, race, driver, place)."""
    now, count, last = {}, {}, {}
    for date in sorted({e[0] for e in entries}):
        before = dict(now)
        for race in {e[1] for e in entries if e[0] == date}:
            field = {}
            for _, _, driver, place in (e for e in entries if e[1] == race):
                field[driver] = min(place, field.get(driver, place))
            for driver, place in field.items():
                mine = before.get(driver, 1500.0)
                for rival, other in field.items():
                    if rival != driver:
                        won = 1 if place < other else 0.5 if place == other else 0
                        expected = 1 / (1 + 10 ** ((before.get(rival, 1500.0) - mine) / 400))
                        now[driver] = now.get(driver, 1500.0) + 32 / (len(field) - 1) * (won - expected)
                now.setdefault(driver, 1500.0)
                count[driver], last[driver] = count.get(driver, 0) + 1, date
    return {d: (round(r, 6), count[d], last[d]) for d, r in now.items()}


@pytest.mark.parametrize("block_entries", [10**6, 60, 1])
def test_ratings_match_a_walk_race_by_race(spark, block_entries):
    draw, entries = random.Random(8), []
    for race in range(25):
        date = dt.date(2001, 1, 1 + race // 2)
        field = draw.sample(range(9), draw.randrange(1, 9))
        entries += [(date, race, driver, draw.randrange(1, 7)) for driver in field + field[:1]]
    results = spark.createDataFrame([(r, d, p) for _, r, d, p in entries] + [(99, 1, 1), (1, None, 1), (1, 3, None)],
                                    "raceId long, driverId long, positionOrder int")
    races = spark.createDataFrame(sorted({(r, date) for date, r, _, _ in entries}), "raceId long, date date")
    found = ratings.driver_ratings_of(results, races, block_entries).collect()
    assert {r.driverId: (round(r.rating, 6), r.races, r.last_race) for r in found} == race_by_race(entries)
    assert sum(r.rating for r in found) == pytest.approx(1500 * len(found))


def test_every_driver_with_a_result_is_rated(spark, sf0001):
    rated = ratings.driver_elo_rating(spark, sf0001).collect()
    results, races = (ratings.current(spark, sf0001, table) for table in ("results", "races"))
    drivers = results.join(races.select("raceId"), "raceId").select("driverId").distinct()
    assert sorted(r.driverId for r in rated) == sorted(r.driverId for r in drivers.collect())
    assert ratings.driver_ratings_of(results.limit(0), races).count() == 0
