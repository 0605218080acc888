"""Data-quality audits of the landing tables and the load plan.

These run over raw landing rows (repeats included) unless a rule asks for
current rows.  Per-table audits are unions of one aggregate per table, so
each table is scanned once, with only the columns the audit needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import NULL_TOKEN, integer_text, name_key
from strata.operators.current import STAMP, conflicting_keys, current_rows, key_has_null
from strata.plans.racing import current
from strata.sources.landing import LandingZone, landing
from strata.sources.manifest import read_manifest

LANDING_TABLES = ["circuits", "constructors", "finish_status", "seasons", "races", "drivers",
                  "results", "sprint_results", "qualifying", "lap_times", "pit_stops"]

# Foreign keys between landing tables: (child table, column, parent table, column).
RELATIONS = [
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
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def position_text_profile(results: DataFrame) -> DataFrame:
    """Each distinct position text (NULL included), its integer reading and
    how many rows carry it."""
    return (results.groupBy("position").agg(F.count(F.lit(1)).alias("rows"))
                   .select("position", integer_text("position").alias("place"), "rows"))


PROFILE_KEY = "table_name string, column_name string, value string, n bigint"


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column of every table: its rows, those that are NULL or hold the source's
    text for a missing value, its distinct values, and the rows of the most frequent one.

    One scan of each table counts the rows of each value, so a value that fills a column
    is one row after the first step.  Tables without rows are listed too.
    """
    parts = []
    for name, df in tables.items():
        # Adding zero makes one value of 0.0 and -0.0.
        plain = [F.col(f.name) + 0.0 if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name) for f in df.schema]
        values = df.select([c.cast("string").alias(f.name) for c, f in zip(plain, df.schema)])
        parts.append(values.unpivot([], values.columns, "column_name", "value")
                           .groupBy(F.lit(name).alias("table_name"), "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame([(name, c, None, 0) for name, df in tables.items() for c in df.columns], PROFILE_KEY)
    value, n = F.col("value"), F.col("n")
    total = lambda kept: F.coalesce(F.sum(F.when(kept, n)), F.lit(0))
    return _union([listed, *parts]).groupBy("table_name", "column_name").agg(
        F.sum(n).alias("rows"), total(value.isNull()).alias("nulls"), total(value == NULL_TOKEN).alias("missing"),
        F.count(value).alias("distinct_values"), F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("top_rows"))


def load_audit_of(table_name: str, df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Newest batch, its text, total rows, newest-batch rows and batches.

    One pass: rows are counted per stamp (one row per batch), and the
    per-batch counts are reduced to the figures.
    """
    per_batch = df.groupBy(stamp).agg(F.count(F.lit(1)).alias("__n"))
    return per_batch.agg(
        F.max(stamp).alias("newest_batch"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.max_by("__n", stamp), F.lit(0)).cast("bigint").alias("newest_batch_rows"),
        F.count(stamp).alias("batches"),
    ).select(F.lit(table_name).alias("table_name"), "newest_batch",
             F.date_format("newest_batch", "yyyy-MM-dd HH:mm:ss").alias("newest_batch_text"),
             "total_rows", "newest_batch_rows", "batches")


def exact_duplicates_of(table_name: str, df: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Per extract holding copies: rows, distinct rows and repeated rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (copies.groupBy(stamp)
                  .agg(F.sum("__n").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
                  .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
                  .filter(F.col("repeated_rows") > 0)
                  .select(F.lit(table_name).alias("table_name"), F.col(stamp).alias("extract_ts"),
                          "rows", "distinct_rows", "repeated_rows"))


def null_key_counts_of(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(key_has_null(keys)).alias("rows_null_key")) \
             .select(F.lit(table_name).alias("table_name"), "rows", "rows_null_key")


def orphans_of(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
               child_name: str, parent_name: str) -> DataFrame:
    """Child rows and orphan rows (non-null id with no parent row).  The
    parent side is reduced to its distinct ids before the join."""
    ids = parent.select(F.col(parent_column).alias("__id")).distinct() \
                .withColumn("__hit", F.lit(True))
    joined = child.select(column).join(ids, F.col(column) == F.col("__id"), "left")
    return joined.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col(column).isNotNull() & F.col("__hit").isNull())
                       .alias("orphans")) \
                 .select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                         "rows", "orphans")


def season_coverage_of(races: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Per season: current races, and how many of them have rows in each of
    the other tables (any row counts)."""
    flagged = races.select("raceId", "year")
    for name, df in others.items():
        ids = df.select("raceId").distinct().withColumn(f"__{name}", F.lit(1))
        flagged = flagged.join(ids, "raceId", "left")
    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("races"),
        *[F.count(f"__{name}").alias(f"with_{name}") for name in others])


def name_collisions_of(drivers: DataFrame) -> DataFrame:
    """Name keys (trimmed, NFC, lower case) shared by two or more drivers."""
    keyed = (drivers.filter(F.col("forename").isNotNull() & F.col("surname").isNotNull())
                    .select("driverId", name_key().alias("name_key")))
    return (keyed.groupBy("name_key")
                 .agg(F.countDistinct("driverId").alias("drivers"),
                      F.array_sort(F.collect_set("driverId")).alias("ids"))
                 .filter(F.col("drivers") >= 2))


def late_arrivals_of(results: DataFrame, races: DataFrame,
                     since: dt.date = dt.date(2024, 1, 1), grace_days: int = 7) -> DataFrame:
    """Result rows that arrived more than ``grace_days`` after the first
    extract following their race.

    The extract stamps form a small side table (one row per extract), so the
    'first extract after the race date' lookup is a broadcast range join.
    """
    stamps = results.select(F.col(STAMP).alias("__due")).distinct()
    dates = races.filter(F.col("date") >= F.lit(since)).select("raceId", "date")
    due = (dates.select("date").distinct()
                .join(F.broadcast(stamps), F.col("__due") > F.to_timestamp(F.col("date")))
                .groupBy("date").agg(F.min("__due").alias("__due")))
    placed = dates.join(due, "date").select("raceId", "__due")
    lateness = F.floor((F.unix_seconds(F.col(STAMP)) - F.unix_seconds(F.col("__due"))) / 86400)
    return (results.select("resultId", "raceId", STAMP).join(placed, "raceId")
                   .filter(F.col(STAMP) > F.col("__due") + F.expr(f"INTERVAL {grace_days} DAYS"))
                   .select("resultId", "raceId", STAMP,
                           lateness.cast("int").alias("lateness_days")))


def race_date_changes_of(races: DataFrame) -> DataFrame:
    schedule = F.struct("date", "time")
    return (races.groupBy("raceId")
                 .agg(F.count_distinct(schedule).alias("__v"),
                      F.min_by(schedule, STAMP).alias("__first"),
                      F.max_by(schedule, STAMP).alias("__latest"))
                 .filter(F.col("__v") > 1)
                 .select("raceId", F.col("__v").alias("versions"),
                         F.col("__first.date").alias("first_date"),
                         F.col("__first.time").alias("first_time"),
                         F.col("__latest.date").alias("latest_date"),
                         F.col("__latest.time").alias("latest_time")))


def change_history_of(df: DataFrame, key: str, stamp: str = STAMP) -> DataFrame:
    """Type-2 history: every distinct version of a keyed row with the stamp it
    became current and the stamp it was replaced; consecutive equal versions
    merge.  A key whose one extract holds two different versions is left out.
    The window runs per key over that key's extracts only."""
    cols = [c for c in df.columns if c != stamp]
    version = F.struct(*[F.col(c) for c in cols])
    distinct = df.dropDuplicates()
    by_key = Window.partitionBy(key)
    clean = (distinct.withColumn("__per_stamp", F.count(F.lit(1)).over(
                 Window.partitionBy(key, stamp)))
                     .withColumn("__bad", F.max("__per_stamp").over(by_key))
                     .filter(F.col("__bad") == 1)
                     .withColumn("__v", version))
    ordered = Window.partitionBy(key).orderBy(stamp)
    starts = (clean.withColumn("__prev", F.lag("__v").over(ordered))
                   .filter(F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(F.col("__v"))))
    return (starts.withColumn("valid_to", F.lead(stamp).over(ordered))
                  .select(*cols, F.col(stamp).alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current")))


# jobs ------------------------------------------------------------------------

def _existing(zone: LandingZone, names: list[str]) -> list[str]:
    return [n for n in names if zone.exists(n)]


def position_text_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw finishing-position text of all results rows."""
    return position_text_profile(landing(spark, source_dir)["results"])


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest batch, rows and batches of every landing table."""
    zone = landing(spark, source_dir)
    return _union([load_audit_of(n, zone[n]) for n in _existing(zone, LANDING_TABLES)])


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracts holding rows that repeat in every column, per table."""
    zone = landing(spark, source_dir)
    return _union([exact_duplicates_of(n, zone[n]) for n in _existing(zone, LANDING_TABLES)])


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """resultIds with two different rows inside one extract."""
    return conflicting_keys(landing(spark, source_dir)["results"], ["resultId"]) \
        .select("resultId", "extract_ts", F.col("rows").cast("bigint").alias("rows"),
                "distinct_rows")


def null_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose trimmed manifest key has a NULL part, per existing table."""
    zone = landing(spark, source_dir)
    specs = [s for s in read_manifest(zone["table_manifest"]) if zone.exists(s.table_name)]
    return _union([null_key_counts_of(s.table_name, zone[s.table_name], s.keys) for s in specs])


MANIFEST_CHECK = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_present", T.BooleanType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])


def manifest_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest key columns checked against the landing tables.

    Which sources exist and their column names are catalogue facts (one row
    per table); the manifest's key lists are exploded and checked against
    them in Spark.
    """
    zone = landing(spark, source_dir)
    manifest = zone["table_manifest"]
    names = [r.table_name for r in manifest.select("table_name").collect()]
    facts = [(n, zone.exists(n), zone[n].columns if zone.exists(n) else []) for n in names]
    catalogue = spark.createDataFrame(facts, MANIFEST_CHECK)
    keys = manifest.select("table_name",
                           F.posexplode("primary_key").alias("__pos", "key_column"))
    trimmed = F.regexp_replace(F.col("key_column"), r"^\s+|\s+$", "")
    return (keys.join(catalogue, "table_name", "left")
                .select("table_name", (F.col("__pos") + 1).cast("int").alias("key_position"),
                        "key_column", trimmed.alias("trimmed"),
                        F.coalesce("source_present", F.lit(False)).alias("source_present"),
                        F.coalesce(F.array_contains("columns", trimmed), F.lit(False))
                         .alias("column_present"),
                        (F.col("key_column") != trimmed).alias("needs_trim")))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose id matches no row of the referenced table, per relation."""
    zone = landing(spark, source_dir)
    return _union([orphans_of(zone[c], col, zone[p], pcol, f"{c}.{col}", f"{p}.{pcol}")
                   for c, col, p, pcol in RELATIONS])


def season_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, races with results, qualifying, laps, pit stops, sprints."""
    zone = landing(spark, source_dir)
    others = {"results": zone["results"], "qualifying": zone["qualifying"],
              "laps": zone["lap_times"], "pit_stops": zone["pit_stops"],
              "sprint": zone["sprint_results"]}
    return season_coverage_of(current(spark, source_dir, "races"), others)


def driver_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised display names shared by several current drivers."""
    return name_collisions_of(current_rows(landing(spark, source_dir)["drivers"], ["driverId"]))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results rows delivered more than a week after they were due."""
    return late_arrivals_of(landing(spark, source_dir)["results"],
                            current(spark, source_dir, "races"))


def race_date_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races whose date or start time changed between extracts."""
    return race_date_changes_of(landing(spark, source_dir)["races"])


def driver_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of every driver."""
    return change_history_of(landing(spark, source_dir)["drivers"], "driverId")


def landing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every column of every landing table holds, before any cleaning."""
    zone = landing(spark, source_dir)
    return column_profile({name: zone[name] for name in LANDING_TABLES})
