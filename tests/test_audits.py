import os

import pytest

from strata.plans import audits, audits_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark

CASES = [
    (audits.landing_profile, audits_sql.LANDING_PROFILE_SQL),
    (audits.position_text_parse, audits_sql.POSITION_TEXT_PARSE_SQL),
    (audits.load_audit, audits_sql.LOAD_AUDIT_SQL),
    (audits.exact_duplicate_rows, audits_sql.EXACT_DUPLICATE_ROWS_SQL),
    (audits.duplicate_keys, audits_sql.DUPLICATE_KEYS_SQL),
    (audits.orphan_references, audits_sql.ORPHAN_REFERENCES_SQL),
    (audits.season_coverage, audits_sql.SEASON_COVERAGE_SQL),
    (audits.late_arrivals, audits_sql.LATE_ARRIVALS_SQL),
    (audits.race_date_changes, audits_sql.RACE_DATE_CHANGES_SQL),
    (audits.driver_change_history, audits_sql.DRIVER_CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    source = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, source), source, sql)


def test_manifest_validation_flags_trailing_blank(spark, sf001):
    rows = {(r.table_name, r.key_position): r
            for r in audits.manifest_validation(spark, sf001).collect()}
    pit = rows[("pit_stops", 2)]
    assert pit.key_column == "driverId " and pit.trimmed == "driverId" and pit.needs_trim
    assert pit.column_present and pit.source_present
    missing = rows[("driver_standings", 1)]
    assert not missing.source_present and not missing.column_present
    assert rows[("qualifying", 4)].key_column == "constructorId"


def test_null_key_report_counts_key_nulls(spark, sf001):
    got = {r[0]: r[1:] for r in rows_of_spark(audits.null_key_report(spark, sf001))}
    assert "driver_standings" not in got
    rows, nulls = got["qualifying"]
    assert rows > 0 and 0 < nulls < rows
    assert got["results"][1] == 0


def test_name_collisions_ignore_case_blanks_and_accent_form(spark):
    # Made-up drivers for the test: one name written four ways, one unique name.
    drivers = spark.createDataFrame(
        [(1, "José", "Sol"), (2, " josé ", "SOL"), (3, "José", "Sol "),
         (4, "Ana", None), (5, "Bo", "Lu")],
        "driverId long, forename string, surname string")
    rows = audits.name_collisions_of(drivers).collect()
    assert len(rows) == 1
    assert rows[0].name_key == "josé sol" and rows[0].ids == [1, 2, 3]


def test_profile_of_odd_values(spark):
    # Made up for the test: both zeros are one value, and a combined accent is not a single one.
    rows = spark.createDataFrame([(0.0, "\\N", None), (-0.0, "\u00e9", None), (1.5, "e\u0301", None), (None, "\\N", None)],
                                 "x double, t string, e int")
    empty = spark.createDataFrame([], "k long")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in audits.column_profile({"a": rows, "b": empty}).collect()}
    assert found == {("a", "x"): (4, 1, 0, 2, 2), ("a", "t"): (4, 0, 2, 3, 2), ("a", "e"): (4, 4, 0, 0, 0), ("b", "k"): (0, 0, 0, 0, 0)}
