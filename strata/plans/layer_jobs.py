"""Pipeline jobs over a landing zone, each writing its own layer tables.

Every job writes into a fresh folder under the cluster's checkpoint root
(``spark.checkpoint.dir``) and returns a DataFrame read back from what it
wrote, so the result stays valid after the job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import NULL_TOKEN, integer_text, lap_time_ms
from strata.operators.current import current_rows, keyed_state
from strata.plans import pipeline
from strata.plans.marts import QUALIFYING_KEY
from strata.session import new_work_dir
from strata.sources.landing import landing
from strata.sources.layers import LayerStore
from strata.sources.manifest import TableSpec, read_manifest

RESULTS = TableSpec.of("results", "results.csv", ["resultId"])
DRIVERS = TableSpec.of("drivers", "drivers.csv", ["driverId"])
SPRINTS = TableSpec.of("sprint_results", "sprint_results.csv", ["resultId"])


def _store(spark: SparkSession, name: str) -> LayerStore:
    return LayerStore(spark, new_work_dir(spark, name))


def _specs(spark: SparkSession, source_dir: str) -> list[TableSpec]:
    return read_manifest(landing(spark, source_dir)["table_manifest"])


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every manifest table's extracts into bronze, one batch per extract."""
    zone = landing(spark, source_dir)
    store = _store(spark, "bronze_load")
    loads = pipeline.load_bronze(store, zone, _specs(spark, source_dir))
    return pipeline.report(spark, loads, pipeline.LOAD_REPORT)


def silver_refresh(spark: SparkSession, source_dir: str,
                   clock: dt.datetime | None = None) -> DataFrame:
    """Bronze load, then one silver refresh run with the newest batch of each
    table upserted on its trimmed manifest key."""
    zone = landing(spark, source_dir)
    store = _store(spark, "silver_refresh")
    specs = _specs(spark, source_dir)
    pipeline.load_bronze(store, zone, specs)
    rows = pipeline.refresh_silver(store, specs, zone, clock)
    return pipeline.report(spark, rows, pipeline.SILVER_REPORT)


def silver_catchup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze results, then every bronze batch applied to silver in stamp order."""
    zone = landing(spark, source_dir)
    store = _store(spark, "silver_catchup")
    pipeline.load_bronze(store, zone, [RESULTS])
    pipeline.refresh_silver_table(store, RESULTS, pipeline.utc_now(), catch_up=True)
    columns = zone["results"].columns
    return store.silver("results", RESULTS.keys).read().select(*columns)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild both marts from current rows and publish them as gold versions."""
    zone = landing(spark, source_dir)
    store = _store(spark, "gold_refresh")
    results = current_rows(zone["results"], ["resultId"])
    drivers = current_rows(zone["drivers"], ["driverId"])
    qualifying = keyed_state(zone["qualifying"], QUALIFYING_KEY)
    rows = pipeline.publish_marts(store, pipeline.build_marts(results, qualifying, drivers))
    return pipeline.report(spark, rows, pipeline.GOLD_REPORT)


def full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold for every manifest table from empty layers;
    returns the wins leaderboard of the published mart."""
    zone = landing(spark, source_dir)
    store = _store(spark, "full_run")
    pipeline.run(store, zone)
    return pipeline.wins_leaderboard_from_gold(store)


def current_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver drivers built from every extract, queried by its qualified name."""
    zone = landing(spark, source_dir)
    store = _store(spark, "current_view")
    pipeline.load_bronze(store, zone, [DRIVERS])
    pipeline.refresh_silver_table(store, DRIVERS, pipeline.utc_now(), catch_up=True)
    name = store.silver("drivers", DRIVERS.keys).qualified_name
    return spark.sql(f"SELECT driverId, forename, surname FROM {name}")


def null_token_hook(df: DataFrame) -> DataFrame:
    """A table transform: the source's missing-value token becomes NULL in
    every text column; other columns are untouched."""
    return df.select(*[
        F.when(F.col(f.name) != F.lit(NULL_TOKEN), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


HOOK_REPORT = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("null_tokens", T.LongType()),
])


def layer_transform_hook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver loads of every manifest table with a transform hook
    that turns the ``\\N`` token into NULL between read and write.

    One row per existing table and layer: rows stored and text values still
    equal to the token (zero when the hook ran on every table).
    """
    zone = landing(spark, source_dir)
    store = _store(spark, "transform_hook")
    specs = _specs(spark, source_dir)
    clock = pipeline.utc_now()
    pipeline.load_bronze(store, zone, specs, transform=null_token_hook, clock=clock)
    pipeline.refresh_silver(store, specs, zone, clock, transform=null_token_hook,
                            catch_up=True)
    parts = []
    for spec in specs:
        if not zone.exists(spec.table_name):
            continue
        for layer, df in (("bronze", store.bronze(spec.table_name).read()),
                          ("silver", store.silver(spec.table_name, spec.keys).read())):
            text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
            tokens = sum((F.col(c) == F.lit(NULL_TOKEN)).cast("long") for c in text) \
                if text else F.lit(0)
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                                F.coalesce(F.sum(tokens), F.lit(0)).cast("long")
                                .alias("null_tokens"))
                           .select(F.lit(layer).alias("layer"),
                                   F.lit(spec.table_name).alias("table_name"),
                                   "rows", "null_tokens"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sprint_columns(df: DataFrame) -> DataFrame:
    """A table transform: adds the place and the fastest lap as numbers to sprint results."""
    return df.withColumns({"place": integer_text("position"), "fastest_lap_ms": lap_time_ms("fastestLapTime")})


def silver_added_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sprint results with the columns that a transform adds, after every extract."""
    store = _store(spark, "added_columns")
    pipeline.load_bronze(store, landing(spark, source_dir), [SPRINTS])
    pipeline.refresh_silver_table(store, SPRINTS, pipeline.utc_now(), transform=sprint_columns, catch_up=True)
    return store.silver("sprint_results", SPRINTS.keys).read().select(
        "resultId", "position", "place", "fastestLapTime", "fastest_lap_ms", "extract_ts", "processed_timestamp")
