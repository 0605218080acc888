"""Structured Streaming jobs over extracts that arrive as a stream.

Each job takes a streaming DataFrame of landing rows and a folder for its
outputs and checkpoint.  Progress lives in the checkpoint, so a stopped job
restarted with the same folder resumes without losing or doubling rows: file
sinks commit through their own log, and a micro-batch that runs again finds
or replaces the rows it wrote before.

An extract may be split over any number of micro-batches, and one micro-batch
may hold several extracts.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.operators.current import row_hash
from strata.sources.layers import LayerStore, VersionedTable, parts_of

# The pandas functions below run in Python workers, which need not have this
# package installed: pickle this module's functions by value so the code
# travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAP_KEY = ["raceId", "driverId", "lap"]
STOP_KEY = ["raceId", "driverId", "stop"]
BATCH_ID, MICRO_BATCH = "batch_id", "micro_batch"


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint) \
                         .trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def appended(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows that a job appended to ``folder``, with their extract's number in
    ``batch_id``, by which the files are laid out."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])).parquet(folder)


def _append_new(batch: DataFrame, folder: str, keys: Sequence[str], stamp: str, near: str | None = None) -> list[int]:
    """Append the rows whose ``keys`` their extract does not hold yet; NULLs are equal.

    New rows and the keys held are shuffled once, in parts that are sorted in memory.
    Only the folders of the batch's own extracts are read.  ``near`` names a key that many
    rows share: of these folders, only rows with its values in the batch are then shuffled.
    Returns the numbers of the extracts, one for each stamp in the batch.
    """
    numbered = batch.withColumn(BATCH_ID, F.unix_micros(stamp))
    rows_of = {r[0]: r[1] for r in numbered.groupBy(BATCH_ID).count().collect()}
    if None in rows_of:
        raise ValueError(f"rows without a batch stamp in {stamp}")
    if not rows_of:
        return []
    # Without rows this only makes the folder, so that it can be read.
    numbered.limit(0).write.mode("append").partitionBy(BATCH_ID).parquet(folder)
    held = appended(batch.sparkSession, folder, batch.schema).filter(F.col(BATCH_ID).isin(list(rows_of)))
    if near:
        values = F.broadcast(numbered.select(F.col(near).alias("__near")).distinct())
        held = held.join(values, F.col(near).eqNullSafe(F.col("__near")), "left_semi")
    both = numbered.withColumn("__new", F.lit(True)).unionByName(
        held.select(BATCH_ID, *[k for k in keys if k != BATCH_ID], F.lit(False).alias("__new")), allowMissingColumns=True)
    held_first = Window.partitionBy(BATCH_ID, *keys).orderBy("__new")
    (both.repartition(parts_of(sum(rows_of.values())), *([near] if near else keys))
         .withColumn("__place", F.row_number().over(held_first)).filter("__place = 1 AND __new")
         .select(*numbered.columns).write.mode("append").partitionBy(BATCH_ID).parquet(folder))
    return list(rows_of)


def ingest_distinct(stream: DataFrame, out: str, keys: Sequence[str] = LAP_KEY,
                    stamp: str = "extract_ts", near: str | None = None) -> None:
    """Append stream rows to the folder ``bronze`` with ``ingestion_timestamp``,
    leaving out a row whose (keys, stamp) was already appended.  ``near`` may name a
    key of which no value has very many rows, but most have some, such as a race."""
    def apply(batch: DataFrame, epoch: int) -> None:
        _append_new(batch.withColumn("ingestion_timestamp", F.col(stamp)), f"{out}/bronze", keys, stamp, near)

    _run(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")


def _unclear(rows: DataFrame, of: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """The keys of ``of`` for which an extract holds different rows, once for each such extract."""
    hashed = rows.select(*keys, stamp, row_hash(rows).alias("__row")).join(of, keys, "left_semi")
    return (hashed.groupBy(*keys, stamp).agg((F.min("__row") != F.max("__row")).alias("__unclear"))
                  .filter("__unclear").drop("__unclear"))


def _newest(rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Per key its row with the newest stamp, as ``row``."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), stamp).alias("row"))


def upsert_stream(stream: DataFrame, store: LayerStore, table: str, keys: Sequence[str],
                  out: str, stamp: str = "extract_ts",
                  before: Callable[[DataFrame, VersionedTable], None] | None = None) -> None:
    """Keep a silver table current: per key, its row from the newest extract that
    holds just one row for it.

    Every micro-batch adds its rows to the folder ``bronze``, and the keys it touches
    are settled again from there, so a second row for a key that comes in a later
    part of an extract takes back what an earlier part had put into silver.  Such
    keys are listed once per extract in the folder ``conflicts``.  Older extracts
    are read only for those that lose their row.  Rows whose key has a NULL part match
    nothing and stay in bronze.  A micro-batch writes its changes only; the run ends with
    one snapshot.

    ``before`` gets the changes, and silver before it takes them: one row for a key,
    which goes where ``gone`` is true.  After a stop it may get the same changes again.
    """
    silver, bronze, keys = store.silver(table, keys), f"{out}/bronze", list(keys)

    def apply(batch: DataFrame, epoch: int) -> None:
        # A micro-batch that runs again replaces what it wrote before.
        (batch.withColumn(BATCH_ID, F.unix_micros(stamp))
              .write.mode("overwrite").parquet(f"{bronze}/{MICRO_BATCH}={epoch}"))
        stored = batch.sparkSession.read.schema(T.StructType([
            *batch.schema.fields, T.StructField(BATCH_ID, T.LongType()), T.StructField(MICRO_BATCH, T.LongType())])).parquet(bronze)
        own, held = stored.filter(F.col(MICRO_BATCH) == epoch), stored.select(*batch.columns)
        first, unstamped = own.agg(F.min(BATCH_ID), F.count_if(F.col(BATCH_ID).isNull())).first()
        if unstamped:
            raise ValueError(f"rows without a batch stamp in {stamp}")
        if first is None:
            return
        silver.create(batch.schema)
        touched = own.select(*keys).dropna().distinct()
        since = stored.filter(F.col(BATCH_ID) >= first).select(*batch.columns)
        recent = since.join(touched, keys, "left_semi").select(*batch.columns)
        unclear = _unclear(since, touched, keys, stamp).persist()
        if _append_new(unclear, f"{out}/conflicts", keys, stamp):
            recent = recent.join(unclear, [*keys, stamp], "left_anti").select(*batch.columns)
        found = _newest(recent, keys, stamp)
        # Silver's row stands for a key that has no other, unless its own extract is unclear now.
        lost = silver.read(of=unclear).join(unclear, [*keys, stamp], "left_semi").select(*keys).persist()
        if not lost.isEmpty():
            clear = (held.join(lost, keys, "left_semi")
                         .join(_unclear(held, lost, keys, stamp), [*keys, stamp], "left_anti").select(*batch.columns))
            found = found.join(lost, keys, "left_anti").unionByName(lost.join(_newest(clear, keys, stamp), keys, "left"))
        changes = silver.stage_changes(found.select(
            *[F.col(k) if k in keys else F.col("row")[k].alias(k) for k in batch.columns],
            F.col("row").isNull().alias("gone")), "gone")
        unclear.unpersist()
        lost.unpersist()
        if before is not None:
            before(changes, silver)
        silver.apply_changes()

    _run(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    if silver.exists() and not silver.versions()[-1].snapshot:
        silver.overwrite(silver.read())


LAPS = "raceId long, driverId long, lap int, position int, time string, milliseconds int, extract_ts timestamp, epoch long"


def running_order(stream: DataFrame, out: str) -> None:
    """Keep every driver's latest lap and place per race from streamed lap positions.

    Every micro-batch adds its rows to the folder ``laps`` and settles the races that it
    touches again from there, as a later part of an extract may make a lap ambiguous.  The
    order of these races is appended to ``order`` with a sequence; a driver without a clear
    lap comes without one, so that an earlier place no longer stands.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        # A micro-batch that runs again replaces what it wrote before.
        (batch.select(*LAP_KEY, "position", "time", "milliseconds", "extract_ts")
              .write.mode("overwrite").parquet(f"{out}/laps/epoch={epoch}"))
        laps = batch.sparkSession.read.schema(LAPS).parquet(f"{out}/laps").filter(F.col("epoch") <= epoch)
        races = laps.filter(F.col("epoch") == epoch).select("raceId").distinct()
        rows = laps.drop("epoch").join(F.broadcast(races), "raceId", "left_semi").repartition("raceId")
        # Up to a lap's first row, the running frame holds all rows of its newest extract.
        newest_first = Window.partitionBy(*LAP_KEY).orderBy(F.desc("extract_ts"))
        newest = (rows.withColumn("row", row_hash(rows))
                      .withColumns({"at": F.row_number().over(newest_first),
                                    "clear": F.min("row").over(newest_first) == F.max("row").over(newest_first)})
                      .filter("at = 1"))
        lap = F.when(F.col("clear"), F.col("lap"))
        (newest.groupBy("raceId", "driverId").agg(F.max(lap).alias("last_lap"), F.max_by("position", lap).alias("position"))
               .withColumn("seq", F.lit(epoch).cast("long"))
               .write.mode("overwrite").parquet(f"{out}/order/epoch={epoch}"))

    _run(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")


ALERT = T.StructType([
    T.StructField("raceId", T.LongType()), T.StructField("driverId", T.LongType()),
    T.StructField("stop", T.IntegerType()), T.StructField("milliseconds", T.IntegerType()),
    T.StructField("duration", T.StringType()), T.StructField("extract_ts", T.TimestampType()),
])
ALERT_STATE = T.StructType([T.StructField("alerted", T.BooleanType())])


def _alert_once(key: tuple, frames: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a stop's earliest long row once; the state remembers the alert."""
    if state.exists:
        return
    rows = pd.concat(list(frames))
    if rows.empty:
        return
    first = rows.sort_values("extract_ts", kind="stable").iloc[:1]
    state.update((True,))
    yield first[["raceId", "driverId", "stop", "milliseconds", "duration", "extract_ts"]]


def long_stop_alerts(stream: DataFrame, out: str, threshold_ms: int = 60000) -> None:
    """Alert once per stop at the earliest extract in which one of its rows
    lasts at least ``threshold_ms``; later corrections neither withdraw nor
    repeat it.  State: one flag per alerted stop."""
    long_rows = (stream.filter(F.col("milliseconds") >= threshold_ms)
                       .select(*STOP_KEY, "milliseconds", "duration", "extract_ts"))
    alerts = long_rows.groupBy(*STOP_KEY).applyInPandasWithState(
        _alert_once, ALERT, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    _run(alerts.writeStream.format("parquet").option("path", f"{out}/alerts")
               .outputMode("append"), f"{out}/checkpoint")
