"""Independent SQL (DuckDB dialect) for the race and season analytics."""

from strata.plans.marts_sql import current

RESULTS = current("results", "resultId")
RACES = current("races", "raceId")
QUALI = current("qualifying", "qualifyId")
INT = "CASE WHEN regexp_matches({c}, '^-?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"
PLACE = INT.format(c="position")

POSITIONS_GAINED_SQL = f"""
SELECT resultId, raceId, driverId, grid, {PLACE} AS place, grid - {PLACE} AS gained
FROM {RESULTS} WHERE grid > 0 AND {PLACE} IS NOT NULL
"""

RETIREMENT_REASONS_SQL = f"""
SELECT ra.year, r.statusId, s.status, count(*)::BIGINT AS results,
       (s.status = 'Finished' OR starts_with(s.status, '+')) AS finished
FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId
JOIN {current('finish_status', 'statusId')} s ON s.statusId = r.statusId
GROUP BY ra.year, r.statusId, s.status
"""

RACE_WINNER_MARGIN_SQL = f"""
WITH r AS (SELECT * FROM {RESULTS} WHERE positionOrder IN (1, 2)
           QUALIFY row_number() OVER (PARTITION BY raceId, positionOrder ORDER BY resultId) = 1)
SELECT w.raceId, w.driverId AS winner, u.driverId AS runner_up,
       (CASE WHEN regexp_matches(u.milliseconds, '^-?[0-9]+$') THEN TRY_CAST(u.milliseconds AS BIGINT) END
        - CASE WHEN regexp_matches(w.milliseconds, '^-?[0-9]+$') THEN TRY_CAST(w.milliseconds AS BIGINT) END)
         AS margin_ms
FROM r w LEFT JOIN r u ON u.raceId = w.raceId AND u.positionOrder = 2
WHERE w.positionOrder = 1
"""

HAT_TRICKS_SQL = f"""
SELECT DISTINCT q.raceId, q.driverId
FROM {QUALI} q JOIN {RESULTS} r ON r.raceId = q.raceId AND r.driverId = q.driverId
WHERE q.position = 1 AND {INT.format(c='r.position')} = 1 AND {INT.format(c='r.rank')} = 1
"""

GRAND_SLAMS_SQL = f"""
WITH h AS ({HAT_TRICKS_SQL}),
l AS (SELECT * FROM {current('lap_times', 'raceId, driverId, lap')})
SELECT h.raceId, h.driverId FROM h
WHERE EXISTS (SELECT 1 FROM l WHERE l.raceId = h.raceId)
  AND NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT lap FROM l WHERE l.raceId = h.raceId) laps
    WHERE NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.raceId = h.raceId AND l2.driverId = h.driverId
                      AND l2.lap = laps.lap AND l2.position = 1))
"""

CIRCUIT_MOST_WINS_SQL = f"""
WITH w AS (
  SELECT ra.circuitId, r.driverId, count(*)::BIGINT AS wins
  FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId
  WHERE {INT.format(c='r.position')} = 1 GROUP BY ra.circuitId, r.driverId
)
SELECT * FROM w WHERE wins = (SELECT max(wins) FROM w w2 WHERE w2.circuitId = w.circuitId)
"""

DRIVER_SEASON_POINTS_SQL = f"""
SELECT ra.year, r.driverId, sum(r.points) AS points, count(DISTINCT r.raceId)::BIGINT AS races,
       count(*) FILTER (WHERE {INT.format(c='r.position')} = 1)::BIGINT AS wins
FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId GROUP BY ra.year, r.driverId
"""

CONSTRUCTOR_SEASON_POINTS_SQL = f"""
SELECT ra.year, r.constructorId, sum(r.points) AS points, count(*)::BIGINT AS results,
       count(DISTINCT r.raceId)::BIGINT AS races
FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId GROUP BY ra.year, r.constructorId
"""

SEASON_POINTS = f"""(
SELECT ra.year, r.driverId, sum(r.points) AS points
FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId GROUP BY ra.year, r.driverId)"""

SEASON_CHAMPIONS_SQL = f"""
WITH p AS {SEASON_POINTS}
SELECT * FROM p WHERE points = (SELECT max(points) FROM p p2 WHERE p2.year = p.year)
"""

TOP_DRIVERS_SQL = f"""
SELECT * FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY points DESC)::BIGINT AS rank FROM {SEASON_POINTS}
) WHERE rank <= 10
"""

WIN_STREAKS_SQL = f"""
WITH s AS (
  SELECT r.driverId, r.raceId, ra.date, ra.round, max(CASE WHEN {INT.format(c='r.position')} = 1
                                                      THEN 1 ELSE 0 END) AS win
  FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId
  GROUP BY r.driverId, r.raceId, ra.date, ra.round
), o AS (
  SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date, round, raceId) AS rn,
         row_number() OVER (PARTITION BY driverId, win ORDER BY date, round, raceId) AS wn
  FROM s
), runs AS (
  SELECT driverId, rn - wn AS g, count(*)::BIGINT AS longest, min(rn) AS first_rn,
         arg_min(raceId, rn) AS streak_start, arg_max(raceId, rn) AS streak_end
  FROM o WHERE win = 1 GROUP BY driverId, rn - wn
)
SELECT driverId, longest, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY longest DESC, first_rn) AS k FROM runs
) WHERE k = 1
"""

TEAMMATE_H2H_SQL = f"""
WITH r AS (SELECT * FROM {RESULTS}),
best AS (SELECT raceId, driverId, min(positionOrder) AS po FROM r GROUP BY raceId, driverId),
e AS (SELECT DISTINCT r.raceId, r.constructorId, r.driverId, b.po FROM r
      JOIN best b ON b.raceId = r.raceId AND b.driverId = r.driverId)
SELECT a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b, count(*)::BIGINT AS races,
       count(*) FILTER (WHERE a.po < b.po)::BIGINT AS a_ahead,
       count(*) FILTER (WHERE b.po < a.po)::BIGINT AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                 AND a.driverId < b.driverId
GROUP BY a.constructorId, a.driverId, b.driverId
"""

RACE_CALENDAR_SQL = f"""
SELECT c.country, ra.year, count(*)::BIGINT AS races, count(DISTINCT ra.circuitId)::BIGINT AS circuits
FROM {RACES} ra JOIN {current('circuits', 'circuitId')} c ON c.circuitId = ra.circuitId
GROUP BY c.country, ra.year
"""
