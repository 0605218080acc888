"""Independent SQL (DuckDB dialect) that states what the mart queries return.

Each constant runs over the landing tables registered as views under their
own names; tests compare the Spark jobs with it.  ``CURRENT`` is the shared
definition of a table's current rows: per key, the row of the newest
``extract_ts``, exact repeats once, ambiguous keys left out.
"""


def current(table: str, keys: str) -> str:
    """SQL for the current rows of ``table`` under the comma-separated keys."""
    return f"""(
  SELECT * EXCLUDE (__n) FROM (
    SELECT *, count(*) OVER (PARTITION BY {keys}) AS __n FROM (
      SELECT DISTINCT * FROM {table} t
      WHERE extract_ts = (SELECT max(extract_ts) FROM {table} u
                          WHERE {' AND '.join(f'u.{k.strip()} = t.{k.strip()}' for k in keys.split(','))})
    )
  ) WHERE __n = 1
)"""


WINS_MART_SQL = f"""
SELECT d.driverId, d.driverRef, d.code, d.forename || ' ' || d.surname AS driver_name,
       count(*)::BIGINT AS total_wins
FROM {current('results', 'resultId')} r
JOIN {current('drivers', 'driverId')} d ON d.driverId = r.driverId
WHERE regexp_matches(r.position, '^-?[0-9]+$') AND TRY_CAST(r.position AS INTEGER) = 1
GROUP BY d.driverId, d.driverRef, d.code, d.forename, d.surname
"""

POLES_MART_SQL = f"""
WITH q AS (
  SELECT DISTINCT * FROM qualifying t
  WHERE (qualifyId IS NULL OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL)
     OR extract_ts = (SELECT max(extract_ts) FROM qualifying u
                      WHERE u.qualifyId = t.qualifyId AND u.raceId = t.raceId
                        AND u.driverId = t.driverId AND u.constructorId = t.constructorId)
)
SELECT d.forename || ' ' || d.surname AS driver_name, count(*)::BIGINT AS total_pole_positions
FROM q JOIN {current('drivers', 'driverId')} d ON d.driverId = q.driverId
WHERE q.position = 1
GROUP BY d.driverId, d.forename, d.surname
"""

WINS_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY total_wins DESC, driverId)::BIGINT AS ordinal, *
FROM ({WINS_MART_SQL})
"""

POLES_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY total_pole_positions DESC, driver_name ASC NULLS LAST)::BIGINT
         AS ordinal, *
FROM ({POLES_MART_SQL})
"""

CONSTRUCTOR_WINS_SQL = f"""
SELECT c.constructorId, c.name, count(*)::BIGINT AS wins, count(DISTINCT r.driverId)::BIGINT AS drivers
FROM {current('results', 'resultId')} r
JOIN {current('constructors', 'constructorId')} c ON c.constructorId = r.constructorId
WHERE regexp_matches(r.position, '^-?[0-9]+$') AND TRY_CAST(r.position AS INTEGER) = 1
GROUP BY c.constructorId, c.name
"""

SPRINT_POINTS_SQL = f"""
SELECT d.driverId, d.forename || ' ' || d.surname AS driver_name,
       sum(s.points)::BIGINT AS sprint_points,
       count(*) FILTER (WHERE regexp_matches(s.position, '^-?[0-9]+$')
                          AND TRY_CAST(s.position AS INTEGER) = 1)::BIGINT AS sprint_wins,
       count(DISTINCT s.raceId)::BIGINT AS sprints
FROM {current('sprint_results', 'resultId')} s
JOIN {current('drivers', 'driverId')} d ON d.driverId = s.driverId
GROUP BY d.driverId, d.forename, d.surname
"""

PODIUM_COUNTS_SQL = f"""
WITH r AS (
  SELECT driverId, CASE WHEN regexp_matches(position, '^-?[0-9]+$')
                        THEN TRY_CAST(position AS INTEGER) END AS place
  FROM {current('results', 'resultId')}
)
SELECT driverId, count(*)::BIGINT AS podiums,
       count(*) FILTER (WHERE place = 1)::BIGINT AS firsts,
       count(*) FILTER (WHERE place = 2)::BIGINT AS seconds,
       count(*) FILTER (WHERE place = 3)::BIGINT AS thirds
FROM r WHERE place BETWEEN 1 AND 3 GROUP BY driverId
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH r AS (
  SELECT r.*, ra.date, CASE WHEN regexp_matches(r.position, '^-?[0-9]+$')
                            THEN TRY_CAST(r.position AS INTEGER) END AS place
  FROM {current('results', 'resultId')} r
  LEFT JOIN {current('races', 'raceId')} ra ON ra.raceId = r.raceId
)
SELECT d.driverId,
       count(DISTINCT r.raceId)::BIGINT AS starts,
       count(*) FILTER (WHERE r.place = 1)::BIGINT AS wins,
       count(*) FILTER (WHERE r.place BETWEEN 1 AND 3)::BIGINT AS podiums,
       coalesce(sum(r.points), 0)::DOUBLE AS points,
       min(r.place) AS best_finish, min(r.date) AS first_race, max(r.date) AS last_race
FROM {current('drivers', 'driverId')} d LEFT JOIN r ON r.driverId = d.driverId
GROUP BY d.driverId
"""
