"""Independent SQL (DuckDB dialect) for the marts of races and race results."""

from strata.plans.marts_sql import current
from strata.plans.racing_sql import PLACE, RACES, RESULTS

RACE_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {PLACE} AS place FROM {RESULTS} r),
q AS (SELECT * FROM {current('qualifying', 'qualifyId')}),
l AS (SELECT raceId, min(milliseconds) AS best FROM {current('lap_times', 'raceId, driverId, lap')} GROUP BY raceId),
p AS (SELECT raceId, count(*) AS stops FROM {current('pit_stops', 'raceId, driverId, stop')} GROUP BY raceId)
SELECT ra.raceId, ra.year, ra.name, c.name AS circuit, c.country,
  (SELECT count(DISTINCT driverId) FROM r WHERE r.raceId = ra.raceId) AS entries,
  (SELECT count(DISTINCT driverId) FROM r WHERE r.raceId = ra.raceId AND place IS NOT NULL) AS classified,
  coalesce((SELECT list(DISTINCT driverId ORDER BY driverId) FROM r WHERE r.raceId = ra.raceId AND place = 1), []) AS winners,
  coalesce((SELECT list(DISTINCT driverId ORDER BY driverId) FROM q WHERE q.raceId = ra.raceId AND position = 1), []) AS pole_sitters,
  l.best AS best_lap_ms, coalesce(p.stops, 0) AS pit_stops
FROM {RACES} ra LEFT JOIN {current('circuits', 'circuitId')} c ON c.circuitId = ra.circuitId
LEFT JOIN l ON l.raceId = ra.raceId LEFT JOIN p ON p.raceId = ra.raceId
"""

RACE_RESULTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM drivers),
e AS (
  SELECT r.*, {PLACE} AS place, ra.year, ra.date, ra.name AS race, ra.circuitId,
    coalesce((SELECT max(d.extract_ts) FROM d WHERE d.driverId = r.driverId AND d.extract_ts < ra.date),
             (SELECT min(d.extract_ts) FROM d WHERE d.driverId = r.driverId)) AS known
  FROM {RESULTS} r JOIN {RACES} ra ON ra.raceId = r.raceId)
SELECT e.resultId, e.raceId, e.year, e.date, e.race, c.name AS circuit, e.driverId, d.forename || ' ' || d.surname AS driver_name,
  d.number, d.code, t.name AS constructor, e.place, e.points, s.status
FROM e LEFT JOIN d ON d.driverId = e.driverId AND d.extract_ts = e.known
LEFT JOIN {current('circuits', 'circuitId')} c ON c.circuitId = e.circuitId
LEFT JOIN {current('constructors', 'constructorId')} t ON t.constructorId = e.constructorId
LEFT JOIN {current('finish_status', 'statusId')} s ON s.statusId = e.statusId
"""
