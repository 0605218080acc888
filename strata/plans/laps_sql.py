"""Independent SQL (DuckDB dialect) for the lap, pit-stop and qualifying analytics."""

from strata.plans.marts_sql import current

LAPS = current("lap_times", "raceId, driverId, lap")
STOPS = current("pit_stops", "raceId, driverId, stop")
RESULTS = current("results", "resultId")
RACES = current("races", "raceId")
LAPMS = ("CASE WHEN regexp_matches({c}, '^[0-9]+:[0-5][0-9]\\.[0-9]{{3}}$') THEN "
         "TRY_CAST(split_part({c}, ':', 1) AS BIGINT) * 60000 + "
         "CAST(round(TRY_CAST(split_part({c}, ':', 2) AS DOUBLE) * 1000) AS BIGINT) END")

LAPS_LED_SQL = f"""
SELECT raceId, driverId, count(*)::BIGINT AS laps_led, min(lap) AS first_led, max(lap) AS last_led
FROM {LAPS} WHERE position = 1 GROUP BY raceId, driverId
"""

POSITION_CHANGES_SQL = f"""
WITH l AS (SELECT * FROM {LAPS}),
p AS (SELECT a.raceId, a.driverId, a.position - b.position AS d
      FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1)
SELECT k.raceId, k.driverId,
       count(p.d) FILTER (WHERE p.d <> 0)::BIGINT AS changes,
       coalesce(sum(-p.d) FILTER (WHERE p.d < 0), 0)::BIGINT AS places_gained,
       coalesce(sum(p.d) FILTER (WHERE p.d > 0), 0)::BIGINT AS places_lost
FROM (SELECT DISTINCT raceId, driverId FROM l) k
LEFT JOIN p ON p.raceId = k.raceId AND p.driverId = k.driverId
GROUP BY k.raceId, k.driverId
"""

FASTEST_LAP_SQL = f"""
WITH l AS (SELECT * FROM {LAPS})
SELECT raceId, driverId, lap, milliseconds, time FROM l
WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.raceId = l.raceId)
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH l AS (SELECT l.*, r.circuitId FROM {LAPS} l JOIN {RACES} r ON r.raceId = l.raceId)
SELECT circuitId, raceId, driverId, lap, milliseconds FROM l
WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.circuitId = l.circuitId)
"""

LAP_TIME_STATS_SQL = f"""
SELECT raceId, driverId, count(*)::BIGINT AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, sum(milliseconds)::BIGINT AS total_ms
FROM {LAPS} GROUP BY raceId, driverId
"""

LAP_TIME_TEXT_CHECK_SQL = """
SELECT * FROM lap_times
WHERE time IS DISTINCT FROM
      (milliseconds // 60000)::VARCHAR || ':' || lpad(((milliseconds % 60000) // 1000)::VARCHAR, 2, '0')
      || '.' || lpad((milliseconds % 1000)::VARCHAR, 3, '0')
"""

PIT_STOP_SUMMARY_SQL = f"""
SELECT raceId, driverId, count(*)::BIGINT AS stops, sum(milliseconds)::BIGINT AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_lap, max(lap) AS last_lap
FROM {STOPS} GROUP BY raceId, driverId
"""

TEAM_PIT_STOP_MEDIAN_SQL = f"""
WITH t AS (SELECT DISTINCT raceId, driverId, constructorId FROM {RESULTS})
SELECT r.year, t.constructorId, count(*)::BIGINT AS stops,
       quantile_cont(s.milliseconds, 0.5) AS median_ms
FROM {STOPS} s JOIN t ON t.raceId = s.raceId AND t.driverId = s.driverId
JOIN {RACES} r ON r.raceId = s.raceId
WHERE t.constructorId IS NOT NULL
GROUP BY r.year, t.constructorId
"""

STINTS_SQL = f"""
WITH s AS (SELECT DISTINCT raceId, driverId, lap FROM {STOPS}),
r AS (SELECT raceId, driverId, max(laps) AS L FROM {RESULTS} GROUP BY raceId, driverId),
k AS (SELECT s.*, r.L, row_number() OVER (PARTITION BY s.raceId, s.driverId ORDER BY s.lap) AS stint,
             coalesce(lag(s.lap) OVER (PARTITION BY s.raceId, s.driverId ORDER BY s.lap) + 1, 1) AS first_lap
      FROM s JOIN r ON r.raceId = s.raceId AND r.driverId = s.driverId),
all_stints AS (
  SELECT raceId, driverId, stint, first_lap, lap AS last_lap FROM k
  UNION ALL
  SELECT raceId, driverId, max(stint) + 1, max(lap) + 1, max(L) FROM k
  GROUP BY raceId, driverId HAVING max(L) > max(lap)
)
SELECT raceId, driverId, stint::INTEGER AS stint, first_lap::INTEGER AS first_lap,
       last_lap::INTEGER AS last_lap, (last_lap - first_lap + 1)::INTEGER AS laps
FROM all_stints
"""

STINT_PACE_SQL = f"""
WITH st AS ({STINTS_SQL}),
u AS (SELECT st.raceId, st.driverId, st.stint, l.lap, l.milliseconds
      FROM st JOIN {LAPS} l ON l.raceId = st.raceId AND l.driverId = st.driverId
      AND l.lap > st.first_lap AND l.lap < st.last_lap AND l.lap <> 1)
SELECT st.raceId, st.driverId, st.stint, count(u.lap)::BIGINT AS laps_used,
       CASE WHEN count(u.lap) >= 2 THEN regr_slope(u.milliseconds, u.lap) END AS slope_ms_per_lap
FROM st LEFT JOIN u ON u.raceId = st.raceId AND u.driverId = st.driverId AND u.stint = st.stint
GROUP BY st.raceId, st.driverId, st.stint
"""

QUALIFYING_GAP_SQL = f"""
WITH q AS (
  SELECT qualifyId, raceId, driverId,
         least({LAPMS.format(c='q1')}, {LAPMS.format(c='q2')}, {LAPMS.format(c='q3')}) AS best_ms
  FROM {current('qualifying', 'qualifyId')}
)
SELECT qualifyId, raceId, driverId, best_ms,
       best_ms - (SELECT min(best_ms) FROM q q2 WHERE q2.raceId = q.raceId) AS gap_ms
FROM q WHERE best_ms IS NOT NULL
"""

RESULT_LAP_CONSISTENCY_SQL = f"""
WITH t AS (SELECT raceId, driverId, count(*)::BIGINT AS timed_laps, sum(milliseconds)::BIGINT AS timed_ms
           FROM {LAPS} GROUP BY raceId, driverId),
r AS (SELECT resultId, raceId, driverId, laps,
             CASE WHEN regexp_matches(milliseconds, '^-?[0-9]+$') THEN TRY_CAST(milliseconds AS BIGINT) END
               AS result_ms FROM {RESULTS})
SELECT r.resultId, r.raceId, r.driverId, r.laps, t.timed_laps, r.result_ms, t.timed_ms
FROM r JOIN t ON t.raceId = r.raceId AND t.driverId = r.driverId
WHERE r.laps <> t.timed_laps OR (r.result_ms IS NOT NULL AND r.result_ms <> t.timed_ms)
"""

LATEST_BATCH_SQL = "SELECT * FROM lap_times WHERE extract_ts = (SELECT max(extract_ts) FROM lap_times)"

LATEST_PER_KEY_SQL = """
SELECT DISTINCT * FROM lap_times t
WHERE extract_ts = (SELECT max(extract_ts) FROM lap_times u
                    WHERE u.raceId = t.raceId AND u.driverId = t.driverId AND u.lap = t.lap)
"""

RACE_GAP_BY_LAP_SQL = f"""
WITH l AS (SELECT * FROM {LAPS} WHERE lap >= 1),
whole AS (
  SELECT a.raceId, a.driverId, a.lap, sum(b.milliseconds)::BIGINT AS elapsed_ms
  FROM l a JOIN l b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap <= a.lap
  GROUP BY a.raceId, a.driverId, a.lap HAVING count(*) = a.lap)
SELECT w.raceId, w.driverId, w.lap, w.elapsed_ms, w.elapsed_ms - min(o.elapsed_ms) AS gap_ms,
       w.elapsed_ms - max(o.elapsed_ms) FILTER (o.elapsed_ms < w.elapsed_ms) AS ahead_ms
FROM whole w JOIN whole o ON o.raceId = w.raceId AND o.lap = w.lap
GROUP BY w.raceId, w.driverId, w.lap, w.elapsed_ms
"""

ON_TRACK_OVERTAKES_SQL = f"""
WITH l AS (SELECT * FROM {LAPS}), p AS (SELECT * FROM {STOPS}),
m AS (
  SELECT b.raceId, b.driverId, b.lap, a.position AS before, b.position AS after
  FROM l a JOIN l b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap + 1
  WHERE b.raceId IN (SELECT raceId FROM p)
    AND NOT EXISTS (SELECT 1 FROM p WHERE p.raceId = b.raceId AND p.driverId = b.driverId AND p.lap IN (b.lap - 1, b.lap)))
SELECT a.driverId, b.driverId AS overtaken, count(*) AS overtakes, count(DISTINCT a.raceId) AS races
FROM m a JOIN m b ON b.raceId = a.raceId AND b.lap = a.lap AND a.before > b.before AND a.after < b.after
GROUP BY ALL
"""
