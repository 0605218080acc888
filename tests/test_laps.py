import math
import os

import pytest

from strata.plans import laps, laps_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    (laps.on_track_overtakes, laps_sql.ON_TRACK_OVERTAKES_SQL),
    (laps.laps_led, laps_sql.LAPS_LED_SQL),
    (laps.position_changes, laps_sql.POSITION_CHANGES_SQL),
    (laps.fastest_lap_per_race, laps_sql.FASTEST_LAP_SQL),
    (laps.circuit_lap_records, laps_sql.CIRCUIT_LAP_RECORDS_SQL),
    (laps.lap_time_stats, laps_sql.LAP_TIME_STATS_SQL),
    (laps.lap_time_text_check, laps_sql.LAP_TIME_TEXT_CHECK_SQL),
    (laps.pit_stop_summary, laps_sql.PIT_STOP_SUMMARY_SQL),
    (laps.team_pit_stop_median, laps_sql.TEAM_PIT_STOP_MEDIAN_SQL),
    (laps.stint_lengths, laps_sql.STINTS_SQL),
    (laps.stint_pace_trend, laps_sql.STINT_PACE_SQL),
    (laps.qualifying_gap_to_pole, laps_sql.QUALIFYING_GAP_SQL),
    (laps.result_lap_consistency, laps_sql.RESULT_LAP_CONSISTENCY_SQL),
    (laps.latest_batch, laps_sql.LATEST_BATCH_SQL),
    (laps.latest_per_key, laps_sql.LATEST_PER_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    source = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, source), source, sql)


def test_lap_time_quantiles_rank_bound(spark, sf001):
    got = {r[0]: r[1:] for r in rows_of_spark(laps.lap_time_quantiles(spark, sf001))}
    values_sql = f"""
    SELECT r.circuitId, list(l.milliseconds ORDER BY l.milliseconds)
    FROM {laps_sql.LAPS} l JOIN {laps_sql.RACES} r ON r.raceId = l.raceId GROUP BY r.circuitId"""
    for circuit, values in rows_of_sql(sf001, values_sql):
        n, p50, p90 = got[circuit]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_overtakes_leave_out_pit_stops_and_gaps(spark):
    # Made up for the test: in race 1, driver 3 passes 1 and 2 on lap 2; 2 passes 1 on lap 4,
    # while 1 is in the pits; race 2 has the same laps but no stops.
    order = {1: [1, 2, 3], 2: [3, 1, 2], 3: [3, 1, 2], 4: [3, 2, 1], 5: [3, 2, 1]}
    rows = [(race, driver, lap, place) for race in (1, 2) for lap, field in order.items() for place, driver in enumerate(field, 1)]
    timed = spark.createDataFrame(rows, "raceId long, driverId long, lap int, position int")
    stops = lambda *at: spark.createDataFrame([(1, d, lap) for d, lap in at], "raceId long, driverId long, lap int")
    found = lambda s: {tuple(r) for r in laps.overtakes_of(timed, s).collect()}
    assert found(stops((1, 4))) == {(3, 1, 1, 1), (3, 2, 1, 1)}
    assert found(stops((1, 3))) == {(3, 1, 1, 1), (3, 2, 1, 1)}
    assert found(stops((1, 5))) == {(3, 1, 1, 1), (3, 2, 1, 1), (2, 1, 1, 1)}


@pytest.mark.parametrize("job,shuffles", [(laps.fastest_lap_per_race, 1), (laps.race_gap_by_lap, 1), (laps.on_track_overtakes, 3)])
def test_laps_are_shuffled_once(spark, sf0001, job, shuffles):
    # Overtakes also shuffle the stops and the passes of each pair of drivers.
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles
