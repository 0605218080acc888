"""Independent SQL (DuckDB dialect) for what the pipeline jobs leave behind."""

# Applying every results extract in stamp order as an upsert on resultId,
# rejecting an extract in which one resultId holds two different rows, ends
# with each resultId's row from the newest accepted extract that holds it.
SILVER_CATCHUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM results),
rejected AS (
  SELECT DISTINCT extract_ts FROM d GROUP BY extract_ts, resultId HAVING count(*) > 1
),
ok AS (SELECT * FROM d WHERE extract_ts NOT IN (SELECT extract_ts FROM rejected))
SELECT * FROM ok
WHERE extract_ts = (SELECT max(extract_ts) FROM ok o2 WHERE o2.resultId = ok.resultId)
"""

SILVER_ADDED_COLUMNS_SQL = """
SELECT DISTINCT resultId, position,
  CASE WHEN regexp_matches(position, '^-?[0-9]+$') THEN TRY_CAST(position AS INTEGER) END AS place, fastestLapTime,
  CASE WHEN regexp_matches(fastestLapTime, '^[0-9]+:[0-5][0-9][.][0-9]{3}$')
       THEN split_part(fastestLapTime, ':', 1)::BIGINT * 60000 + replace(split_part(fastestLapTime, ':', 2), '.', '')::BIGINT END AS fastest_lap_ms,
  extract_ts
FROM sprint_results s WHERE extract_ts = (SELECT max(extract_ts) FROM sprint_results n WHERE n.resultId = s.resultId)
"""
