import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.functions.text import integer_text
from strata.plans import sources_jobs
from strata.sources.typed import read_typed, split_bad_rows


def test_typed_read_matches_source_where_valid(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sprint_results.parquet")
    typed = sources_jobs.typed_source_read(spark, sf001)
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["milliseconds"] == "bigint"
    assert dict(typed.dtypes)["position"] == "int"
    nulls_in = raw.filter(F.col("time").isNull() | (F.col("time") == "\\N")).count()
    assert typed.filter(F.col("time").isNull()).count() == nulls_in


def test_typed_read_fails_naming_the_column(spark):
    # Made-up rows for the test: one position is not an integer.
    df = spark.createDataFrame([("1", "x"), ("\\N", "\\N"), ("2.5", "y")], "position string, t string")
    with pytest.raises(PySparkException, match="column position"):
        read_typed(df, {"position": "int"}).collect()
    ok = read_typed(df.filter("position != '2.5'"), {"position": "int"}).collect()
    assert [(r.position, r.t) for r in ok] == [(1, "x"), (None, None)]


def test_quarantine_split_is_complete(spark, odd):
    results = spark.read.parquet(f"{odd}/results.parquet")
    good, bad = split_bad_rows(results, sources_jobs.RESULT_TYPES, ["resultId", "extract_ts"])
    assert good.count() + bad.count() == results.count()
    bad_rows = bad.collect()
    assert bad_rows and all(r.bad_column == "fastestLapSpeed" and "," in r.raw_value
                            for r in bad_rows)


def test_quarantine_reports_first_bad_column(spark):
    # Made-up rows for the test: row 2 is bad in two columns, row 3 overflows.
    df = spark.createDataFrame(
        [(1, "1", "5", "1,5"), (2, "x", "y", "2.0"), (3, "99999999999", "1", "3")],
        "id long, a string, b string, c string")
    _, bad = split_bad_rows(df, [("a", "int"), ("b", "int"), ("c", "double")], ["id"])
    assert sorted((r.id, r.bad_column, r.raw_value) for r in bad.collect()) == \
        [(1, "c", "1,5"), (2, "a", "x"), (3, "a", "99999999999")]


def test_a_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("-2",), ("1.0",), ("\\N",), (None,)], "position string")
    assert [r[0] for r in rows.select(integer_text("position")).collect()] == [1, None, -2, None, None, None]
