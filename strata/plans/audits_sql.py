"""Independent SQL (DuckDB dialect) for the data-quality audits."""

from strata.plans.marts_sql import current

TABLES = ["circuits", "constructors", "finish_status", "seasons", "races", "drivers",
          "results", "sprint_results", "qualifying", "lap_times", "pit_stops"]

POSITION_TEXT_PARSE_SQL = """
SELECT position, CASE WHEN regexp_matches(position, '^-?[0-9]+$') THEN TRY_CAST(position AS INTEGER) END
         AS place, count(*)::BIGINT AS rows
FROM results GROUP BY position
"""

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, max(extract_ts) AS newest_batch,
       strftime(max(extract_ts), '%Y-%m-%d %H:%M:%S') AS newest_batch_text,
       count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE extract_ts = (SELECT max(extract_ts) FROM {t}))::BIGINT AS newest_batch_rows,
       count(DISTINCT extract_ts)::BIGINT AS batches
FROM {t}""" for t in TABLES)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT '{t}' AS table_name, a.extract_ts, a.rows, b.distinct_rows,
         (a.rows - b.distinct_rows)::BIGINT AS repeated_rows
  FROM (SELECT extract_ts, count(*)::BIGINT AS rows FROM {t} GROUP BY extract_ts) a
  JOIN (SELECT extract_ts, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM {t})
        GROUP BY extract_ts) b ON a.extract_ts = b.extract_ts
) WHERE repeated_rows > 0""" for t in TABLES)

DUPLICATE_KEYS_SQL = """
SELECT resultId, extract_ts, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM results GROUP BY ALL)
GROUP BY resultId, extract_ts HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}.{col}' AS child, '{p}.{pcol}' AS parent, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p}
                                                                 WHERE {pcol} IS NOT NULL))::BIGINT
         AS orphans
FROM {c}""" for c, col, p, pcol in [
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("sprint_results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "finish_status", "statusId"),
    ("sprint_results", "statusId", "finish_status", "statusId"),
    ("results", "driverId", "drivers", "driverId"),
    ("sprint_results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("results", "raceId", "races", "raceId"),
    ("sprint_results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("races", "year", "seasons", "year"),
])

SEASON_COVERAGE_SQL = f"""
SELECT r.year, count(*)::BIGINT AS races,
       count(*) FILTER (WHERE r.raceId IN (SELECT raceId FROM results))::BIGINT AS with_results,
       count(*) FILTER (WHERE r.raceId IN (SELECT raceId FROM qualifying))::BIGINT AS with_qualifying,
       count(*) FILTER (WHERE r.raceId IN (SELECT raceId FROM lap_times))::BIGINT AS with_laps,
       count(*) FILTER (WHERE r.raceId IN (SELECT raceId FROM pit_stops))::BIGINT AS with_pit_stops,
       count(*) FILTER (WHERE r.raceId IN (SELECT raceId FROM sprint_results))::BIGINT AS with_sprint
FROM {current('races', 'raceId')} r GROUP BY r.year
"""

LATE_ARRIVALS_SQL = f"""
WITH ra AS (SELECT raceId, date FROM {current('races', 'raceId')} WHERE date >= DATE '2024-01-01'),
s AS (SELECT DISTINCT extract_ts AS due FROM results),
d AS (SELECT ra.raceId, (SELECT min(due) FROM s WHERE s.due > ra.date::TIMESTAMPTZ) AS due FROM ra)
SELECT r.resultId, r.raceId, r.extract_ts,
       floor(epoch(r.extract_ts - d.due) / 86400)::INTEGER AS lateness_days
FROM results r JOIN d ON d.raceId = r.raceId
WHERE r.extract_ts > d.due + INTERVAL 7 DAY
"""

RACE_DATE_CHANGES_SQL = """
SELECT raceId, count(DISTINCT (date, time))::BIGINT AS versions,
       arg_min(date, extract_ts) AS first_date, arg_min(time, extract_ts) AS first_time,
       arg_max(date, extract_ts) AS latest_date, arg_max(time, extract_ts) AS latest_time
FROM races GROUP BY raceId HAVING count(DISTINCT (date, time)) > 1
"""

DRIVER_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM drivers),
ok AS (SELECT * FROM d WHERE driverId NOT IN (
         SELECT driverId FROM d GROUP BY driverId, extract_ts HAVING count(*) > 1)),
v AS (SELECT *, lag((driverRef, number, code, forename, surname, dob, nationality, url))
                  OVER (PARTITION BY driverId ORDER BY extract_ts) AS prev
      FROM ok),
s AS (SELECT * FROM v WHERE prev IS NULL OR
        prev IS DISTINCT FROM (driverRef, number, code, forename, surname, dob, nationality, url))
SELECT driverId, driverRef, number, code, forename, surname, dob, nationality, url,
       extract_ts AS valid_from, lead(extract_ts) OVER (PARTITION BY driverId ORDER BY extract_ts) AS valid_to,
       valid_to IS NULL AS is_current
FROM s
"""

LANDING_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, name AS column_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
  coalesce(sum(n) FILTER (value = '\\N'), 0)::BIGINT AS missing, count(value) AS distinct_values,
  coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (SELECT name, value, count(*) AS n
      FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (value FOR name IN (*)) GROUP BY ALL)
GROUP BY name
""" for table in TABLES)
