"""Independent SQL (DuckDB dialect) for standings and features over time."""

from strata.plans.racing_sql import PLACE, RACES, RESULTS

RACE_ENTRY_FEATURES_SQL = f"""
WITH e AS (
  SELECT r.*, ra.year, ra.date, ra.round, ra.circuitId FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId),
starts AS (
  SELECT driverId, raceId, date, round, circuitId, min(positionOrder) AS place FROM e GROUP BY ALL)
SELECT e.resultId, e.raceId, e.driverId,
  (SELECT count(*) FROM starts s WHERE s.driverId = e.driverId AND s.date < e.date) AS starts,
  (SELECT count(*) FROM starts s WHERE s.driverId = e.driverId AND s.date < e.date AND s.circuitId = e.circuitId) AS circuit_starts,
  (SELECT e.date - max(s.date) FROM starts s WHERE s.driverId = e.driverId AND s.date < e.date) AS days_since,
  (SELECT list_avg(list(s.place ORDER BY s.date DESC, s.round DESC, s.raceId DESC)[1:5])
   FROM starts s WHERE s.driverId = e.driverId AND s.date < e.date) AS form,
  (SELECT coalesce(sum(t.points), 0) FROM e t
   WHERE t.constructorId = e.constructorId AND t.year = e.year AND t.date < e.date) AS team_points
FROM e
"""

DRIVER_STANDINGS_SQL = f"""
WITH e AS (
  SELECT r.raceId, r.driverId, ra.year, ra.date, ra.round, r.points, coalesce({PLACE} = 1, false) AS won
  FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId),
ordered AS (SELECT raceId, year, row_number() OVER (PARTITION BY year ORDER BY date, round, raceId) AS at FROM {RACES}),
drivers AS (SELECT DISTINCT year, driverId FROM e),
grid AS (
  SELECT o.raceId, o.year, o.at, d.driverId, sum(coalesce(x.points, 0)) OVER w AS points, sum(coalesce(x.wins, 0)) OVER w AS wins,
         x.driverId IS NOT NULL AS raced
  FROM ordered o JOIN drivers d ON d.year = o.year
  LEFT JOIN (SELECT raceId, driverId, sum(points) AS points, count(*) FILTER (won) AS wins FROM e GROUP BY ALL) x
    ON x.raceId = o.raceId AND x.driverId = d.driverId
  WINDOW w AS (PARTITION BY o.year, d.driverId ORDER BY o.at)),
ranked AS (SELECT *, rank() OVER (PARTITION BY raceId ORDER BY points DESC) AS place FROM grid)
SELECT raceId, driverId, year, points AS cum_points, wins::BIGINT AS cum_wins, place FROM ranked WHERE raced
"""

CHAMPIONSHIP_PUBLICATION_LOG_SQL = f"""
WITH v AS (
  SELECT resultId, extract_ts, any_value(raceId) AS raceId, any_value(driverId) AS driverId, any_value(points) AS points
  FROM (SELECT DISTINCT * FROM results) GROUP BY resultId, extract_ts HAVING count(*) = 1),
spans AS (
  SELECT v.*, ra.year, (SELECT min(extract_ts) FROM v o WHERE o.resultId = v.resultId) AS first,
    (SELECT min(extract_ts) FROM v o WHERE o.resultId = v.resultId AND o.extract_ts > v.extract_ts) AS until
  FROM v JOIN {RACES} ra ON ra.raceId = v.raceId),
touched AS (
  SELECT extract_ts, year, driverId FROM spans UNION SELECT until, year, driverId FROM spans WHERE until IS NOT NULL)
SELECT t.extract_ts, t.year, t.driverId,
  coalesce(sum(s.points) FILTER (s.extract_ts = t.extract_ts AND s.extract_ts = s.first), 0) AS new_points,
  coalesce(sum(s.points) FILTER (s.extract_ts = t.extract_ts AND s.extract_ts > s.first), 0)
    - coalesce(sum(s.points) FILTER (s.until = t.extract_ts), 0) AS corrected_points,
  coalesce(sum(s.points) FILTER (s.extract_ts <= t.extract_ts AND (s.until IS NULL OR s.until > t.extract_ts)), 0) AS points
FROM touched t JOIN spans s ON s.year = t.year AND s.driverId = t.driverId
GROUP BY t.extract_ts, t.year, t.driverId
"""
