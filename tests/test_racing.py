import os

import pytest

from strata.plans import racing, racing_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    (racing.positions_gained, racing_sql.POSITIONS_GAINED_SQL),
    (racing.retirement_reasons, racing_sql.RETIREMENT_REASONS_SQL),
    (racing.race_winner_margin, racing_sql.RACE_WINNER_MARGIN_SQL),
    (racing.hat_tricks, racing_sql.HAT_TRICKS_SQL),
    (racing.grand_slams, racing_sql.GRAND_SLAMS_SQL),
    (racing.circuit_most_wins, racing_sql.CIRCUIT_MOST_WINS_SQL),
    (racing.driver_season_points, racing_sql.DRIVER_SEASON_POINTS_SQL),
    (racing.constructor_season_points, racing_sql.CONSTRUCTOR_SEASON_POINTS_SQL),
    (racing.season_champions, racing_sql.SEASON_CHAMPIONS_SQL),
    (racing.top_drivers_per_season, racing_sql.TOP_DRIVERS_SQL),
    (racing.win_streaks, racing_sql.WIN_STREAKS_SQL),
    (racing.teammate_head_to_head, racing_sql.TEAMMATE_H2H_SQL),
    (racing.race_calendar_by_country, racing_sql.RACE_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    source = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, source), source, sql)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact_sql = f"""
    SELECT ra.circuitId, count(DISTINCT r.driverId) FROM {racing_sql.RESULTS} r
    JOIN {racing_sql.RACES} ra ON ra.raceId = r.raceId GROUP BY ra.circuitId"""
    exact = dict(rows_of_sql(sf001, exact_sql))
    approx = dict(rows_of_spark(racing.approx_distinct_drivers_per_circuit(spark, sf001)))
    assert exact.keys() == approx.keys()
    for circuit, n in exact.items():
        assert abs(approx[circuit] - n) <= 0.05 * n
