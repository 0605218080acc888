"""Typed reads and quarantine of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir
from strata.sources.landing import landing
from strata.sources.typed import read_typed, split_bad_rows

# Declared types of the sprint results columns the source writes as text.
SPRINT_TYPES = {"position": "int", "milliseconds": "bigint", "fastestLap": "int"}

# Declared types of the results columns checked before loading, in the order
# a bad row reports its first offending column.
RESULT_TYPES = [("position", "int"), ("milliseconds", "bigint"), ("fastestLap", "int"),
                ("rank", "int"), ("fastestLapSpeed", "double")]


def typed_source_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sprint results with ``\\N`` as NULL and numeric text as numbers; an
    invalid value fails the read naming its column."""
    return read_typed(landing(spark, source_dir)["sprint_results"], SPRINT_TYPES)


def bad_value_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results split into typed good rows and quarantined bad rows; both are
    written, and the quarantine table is returned."""
    results = landing(spark, source_dir)["results"]
    good, bad = split_bad_rows(results, RESULT_TYPES, ["resultId", "extract_ts"])
    root = new_work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/results")
    good.write.mode("overwrite").parquet(f"{root}/typed/results")
    return spark.read.parquet(f"{root}/quarantine/results")
