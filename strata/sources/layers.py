"""Layer tables on plain Parquet: append-only bronze, versioned silver and gold.

Layout under a root folder::

    <root>/bronze/<table>/data/batch_id=<n>/       one appended batch
    <root>/<layer>/<table>/snapshots/version=<n>/  whole table at version n
    <root>/<layer>/<table>/changes/version=<n>/    rows a change set holds at n
    <root>/<layer>/<table>/upserts/version=<n>/    rows of an upsert run that ended at n
    <root>/<layer>/<table>/history/                one row per write

The history table is the commit record: data is written first and the
history row last, and readers only see what history lists, so a job that
stops half-way leaves nothing visible and its retry overwrites the partial
folder.  One writer per table is assumed; there is no locking across
writers or transactions across tables.

Silver and gold versions are either a snapshot (create, restore, overwrite
and the last version of every upsert run) or a change set.  Reading a change
version takes the newest snapshot at or below it plus the change sets above
that snapshot and keeps, per key, the row of the highest version.  This lets
one run apply many pending batches with a fixed number of Spark jobs while
every batch still becomes its own readable version.  An upsert run marks the rows
that no later batch of it replaced; into an empty table, these are the snapshot.

History rows are collected to the driver: one small row per write, a bound
set by the number of writes, never by the data.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.current import key_has_null, row_hash

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("source_version", T.LongType()),
    T.StructField("batch_stamp", T.TimestampType()),
    T.StructField("rows_total", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_null_key", T.LongType()),
    T.StructField("snapshot", T.BooleanType()),
    T.StructField("changes", T.BooleanType()),
    T.StructField("schema", T.StringType()),
])

HISTORY_COLUMNS = ["version", "timestamp", "operation", "source_version",
                   "rows_total", "rows_inserted", "rows_updated", "rows_null_key"]

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class SchemaMismatchError(ValueError):
    """A batch whose columns or values do not fit the stored schema."""


class ConflictingKeysError(ValueError):
    """A batch in which one non-null key holds two different rows."""


class UnknownVersionError(ValueError):
    """A version number that was never written."""


def _identifier(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a valid layer or table name: {name!r}")
    return name


# Marks a row in a change set that takes its key out of the table.
GONE = "__gone"

# Columns that an upsert run writes beside the table's own: the row's version, whether no
# later batch of the run replaced it, whether its key was there before, and whether its
# batch holds another row for the key.
AT, STAYS, KNOWN, CLASHES = "__version", "__stays", "__known", "__clashes"
_MARKS = T.StructType([T.StructField(AT, T.LongType()), *[T.StructField(c, T.BooleanType()) for c in (STAYS, KNOWN, CLASHES)]])

# A new batch with at least this part of all new rows is written by the tasks that read it.
LARGE_PART = 0.125

# Rows per written file; a batch larger than this is spread over several
# tasks so no single task writes a whole extract.
ROWS_PER_FILE = 4_000_000

# Rows that one task sorts: few enough to stay in memory.
ROWS_PER_SORT = 500_000


def parts_of(rows: int) -> int:
    """In how many parts to shuffle ``rows`` rows that are sorted after it."""
    return max(1, -(-rows // ROWS_PER_SORT))


def spread_by_batch(df: DataFrame, batch_col: str, rows_of: dict, key_type: T.DataType,
                    rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Shuffle so each batch lands in ``ceil(rows / rows_per_file)`` tasks.

    The bucket of a row is a hash of all its columns, so a retried task sees
    exactly the same rows.  Small batches end up as one file each instead of
    one file per input task.
    """
    spark = df.sparkSession
    buckets = {b: max(1, -(-n // rows_per_file)) for b, n in rows_of.items()}
    mapping = spark.createDataFrame(
        list(buckets.items()),
        T.StructType([T.StructField("__b", key_type), T.StructField("__buckets", T.LongType())]))
    salted = (df.join(F.broadcast(mapping), F.col(batch_col) == F.col("__b"))
                .withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]),
                                             F.col("__buckets")))
                .drop("__b", "__buckets"))
    return (salted.repartition(max(1, sum(buckets.values())), batch_col, "__salt")
                  .drop("__salt"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def conform(df: DataFrame, schema: T.StructType,
            keep: Sequence[str] = ()) -> DataFrame:
    """Cast a batch to the stored schema, failing instead of guessing.

    Column names must match in name and order: a missing, extra or reordered
    column is rejected, because a positional reader would silently shift it.
    A column of another type is cast, and the batch is rejected if any
    non-NULL value does not survive the cast.  Columns named in ``keep`` pass
    through after the table's columns.
    """
    want = [f.name for f in schema.fields]
    got = [c for c in df.columns if c not in keep]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        detail = (f"missing {missing}" if missing else "") + \
                 (f" extra {extra}" if extra else "")
        raise SchemaMismatchError(
            f"columns do not match the stored schema: {detail.strip() or 'reordered'}")
    current = {f.name: f.dataType for f in df.schema.fields}
    recast = [f for f in schema.fields if current[f.name] != f.dataType]
    if recast:
        bad = None
        for f in recast:
            cond = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            bad = cond if bad is None else (bad | cond)
        offending = df.filter(bad).limit(1).collect()
        if offending:
            names = [f.name for f in recast]
            raise SchemaMismatchError(
                f"values in {names} do not fit the stored types: {offending[0]}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       if f in recast else F.col(f.name) for f in schema.fields],
                     *[F.col(c) for c in keep])


@dataclass(frozen=True)
class BatchOutcome:
    """What an upsert run did with one batch."""

    batch_stamp: dt.datetime | None
    status: str  # 'applied' or 'rejected'
    version: int | None
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_total: int = 0
    rows_null_key: int = 0


class _Table:
    """Common parts: paths, the history table and view registration."""

    def __init__(self, store: "LayerStore", layer: str, name: str):
        self.store = store
        self.spark: SparkSession = store.spark
        self.layer = _identifier(layer)
        self.name = _identifier(name)
        self.path = f"{store.root}/{layer}/{name}"
        self.history_path = f"{self.path}/history"
        self._history: list[T.Row] | None = None

    # history ---------------------------------------------------------------

    def _load_history(self) -> list[T.Row]:
        if self._history is None:
            if self.store.exists(self.history_path):
                rows = (self.spark.read.schema(HISTORY_SCHEMA)
                        .parquet(self.history_path).collect())
            else:
                rows = []
            self._history = sorted(rows, key=lambda r: (r.version is None, r.version or 0,
                                                        r.timestamp))
        return self._history

    def _append_history(self, rows: list[dict]) -> None:
        full = [{f.name: r.get(f.name) for f in HISTORY_SCHEMA.fields} for r in rows]
        (self.spark.createDataFrame(full, HISTORY_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.history_path))
        self._history = None

    def exists(self) -> bool:
        return any(r.operation == "CREATE" or r.snapshot for r in self._load_history()
                   if r.version is not None)

    def versions(self) -> list[T.Row]:
        return [r for r in self._load_history() if r.version is not None]

    def head(self) -> int | None:
        versions = self.versions()
        return versions[-1].version if versions else None

    @property
    def schema(self) -> T.StructType:
        """The stored columns, those added last included."""
        recorded = [r.schema for r in self._load_history() if r.schema]
        if not recorded:
            raise UnknownVersionError(f"{self.layer}.{self.name} has not been created")
        return T.StructType.fromJson(json.loads(recorded[-1]))

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        if not self.store.exists(self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
        return (self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
                    .filter(F.col("version").isNotNull())
                    .select(*HISTORY_COLUMNS)
                    .orderBy(F.col("version").desc()))

    @property
    def qualified_name(self) -> str:
        return f"{self.store.database(self.layer)}.{self.name}"

    def _register(self, select_sql: str) -> None:
        database = self.store.database(self.layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{self.name}` AS {select_sql}")


def _quoted_path(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


class BronzeTable(_Table):
    """Append-only table; every batch is a partition keyed by its stamp."""

    STAMP = "ingestion_timestamp"

    def __init__(self, store: "LayerStore", name: str):
        super().__init__(store, "bronze", name)
        self.data_path = f"{self.path}/data"

    def create(self, schema: T.StructType) -> bool:
        """Create the table empty with ``schema`` (version 0); no-op if it exists."""
        if self.exists():
            return False
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        (self.spark.createDataFrame([], with_batch).write.mode("overwrite")
             .partitionBy("batch_id").parquet(self.data_path))
        self._append_history([{"version": 0, "timestamp": _now(), "operation": "CREATE",
                               "rows_total": 0, "rows_inserted": 0, "rows_updated": 0,
                               "rows_null_key": 0, "snapshot": True, "changes": False,
                               "schema": schema.json()}])
        self.register_view()
        return True

    def batches(self) -> list[T.Row]:
        return [r for r in self.versions() if r.operation == "APPEND"]

    def rejected(self) -> list[dt.datetime]:
        """Stamps of batches left out because a newer one had been loaded before."""
        return [r.batch_stamp for r in self._load_history() if r.operation == "REJECT"]

    def read(self, after: dt.datetime | None = None) -> DataFrame:
        """Every committed batch (or those stamped after ``after``), table
        columns only.  The committed batches are a partition filter on literals, so
        half-written and skipped batch folders are never scanned."""
        schema = self.schema
        batches = [r for r in self.batches() if after is None or r.batch_stamp > after]
        if not batches:
            return self.spark.createDataFrame([], schema)
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        return (self.spark.read.schema(with_batch).option("basePath", self.data_path)
                    .parquet(self.data_path)
                    .filter(F.col("batch_id").isin([_micros(r.batch_stamp) for r in batches]))
                    .drop("batch_id"))

    def newest_batch(self) -> DataFrame:
        """The rows of the newest committed batch, read by partition filter."""
        schema = self.schema
        batches = self.batches()
        if not batches:
            return self.spark.createDataFrame([], schema)
        newest = max(r.batch_stamp for r in batches)
        return self.spark.read.schema(schema).parquet(
            f"{self.data_path}/batch_id={_micros(newest)}")

    def append_batches(self, df: DataFrame, stamp: str = STAMP) -> list[tuple[dt.datetime, int]]:
        """Append every batch of ``df`` (one per distinct ``stamp``) whose stamp
        is not in the table yet: an insert-only merge on the batch stamp.

        Returns the (stamp, rows) of the batches added.  A stamp older than
        the newest loaded one is left out and put on record once; see ``rejected``.
        """
        df = conform(df, self.schema)
        counts = [(r[0], r[1]) for r in df.groupBy(stamp).agg(F.count(F.lit(1))).collect()]
        if any(s is None for s, _ in counts):
            raise ValueError(f"{self.name}: rows without a batch stamp in {stamp}")
        loaded = {r.batch_stamp for r in self.batches()}
        new = sorted((s, n) for s, n in counts if s not in loaded)
        if not new:
            return []
        stale = [(s, n) for s, n in new if loaded and s < max(loaded)]
        new = new[len(stale):]
        on_record = self.rejected()
        rows = [{"timestamp": _now(), "operation": "REJECT", "batch_stamp": s}
                for s, _ in stale if s not in on_record]
        if not new:
            if rows:
                self._append_history(rows)
            return []
        # The large batches, few by definition, need no shuffle; small ones get a file each.
        least = max(ROWS_PER_FILE, LARGE_PART * sum(n for _, n in new))
        large = [s for s, n in new if n >= least]
        for s in large:
            df.filter(F.col(stamp) == F.lit(s)).write.mode("overwrite").parquet(f"{self.data_path}/batch_id={_micros(s)}")
        small = {s: n for s, n in new if s not in large}
        if small:
            fresh = (df.filter(F.col(stamp).isin(list(small)))
                       .withColumn("batch_id", F.unix_micros(F.col(stamp))))
            (spread_by_batch(fresh, "batch_id", {_micros(s): n for s, n in small.items()}, T.LongType())
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(self.data_path))
        head = self.head() or 0
        total = sum(r.rows_inserted or 0 for r in self.batches())
        for i, (s, n) in enumerate(new, start=1):
            total += n
            rows.append({"version": head + i, "timestamp": _now(), "operation": "APPEND",
                         "batch_stamp": s, "rows_total": total, "rows_inserted": n,
                         "rows_updated": 0, "rows_null_key": 0, "snapshot": False,
                         "changes": True})
        self._append_history(rows)
        self.register_view()
        return new

    def register_view(self) -> None:
        batches = self.batches()
        if not batches:
            # No batch folder yet, so there is no file to read a schema from.
            typed = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                              for f in self.schema.fields)
            self._register(f"SELECT {typed} WHERE false")
            return
        cols = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        committed = ", ".join(str(_micros(r.batch_stamp)) for r in batches)
        self._register(f"SELECT {cols} FROM {_quoted_path(self.data_path)} "
                       f"WHERE batch_id IN ({committed})")


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    delta = ts - dt.datetime(1970, 1, 1)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


class VersionedTable(_Table):
    """A keyed (silver) or rebuilt (gold) table with numbered versions."""

    def __init__(self, store: "LayerStore", layer: str, name: str,
                 keys: Sequence[str] = ()):
        super().__init__(store, layer, name)
        self.keys = list(keys)
        self.snapshots_path = f"{self.path}/snapshots"
        self.changes_path = f"{self.path}/changes"
        self.upserts_path = f"{self.path}/upserts"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.snapshots_path}/version={version}"

    def _upsert_path(self, version: int) -> str:
        return f"{self.upserts_path}/version={version}"

    def _is_filled_by(self, version: int) -> bool:
        """Whether the upsert run that ended at ``version`` found the table empty, so that
        its own rows are the snapshot."""
        if self._version_row(version).operation != "UPSERT":
            return False
        earlier = [r for r in self.versions() if r.version < version]
        while earlier[-1].operation == "UPSERT" and not earlier[-1].snapshot:
            earlier.pop()
        return earlier[-1].snapshot and earlier[-1].rows_total == 0

    def _snapshot(self, version: int) -> DataFrame:
        schema = self.schema
        if not self._is_filled_by(version):
            return self.spark.read.schema(schema).parquet(self._snapshot_path(version))
        return (self.spark.read.schema(T.StructType([*schema.fields, *_MARKS.fields]))
                    .parquet(self._upsert_path(version)).filter(STAYS).select(*schema.names))

    # creation and reads ----------------------------------------------------

    def create(self, schema: T.StructType) -> bool:
        """Create the table empty as version 0; no-op if it exists."""
        if self.exists():
            return False
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(
            self._snapshot_path(0))
        self._append_history([{"version": 0, "timestamp": _now(), "operation": "CREATE",
                               "rows_total": 0, "rows_inserted": 0, "rows_updated": 0,
                               "rows_null_key": 0, "snapshot": True, "changes": False,
                               "schema": schema.json()}])
        self.register_view()
        return True

    def add_columns(self, fields: Sequence[T.StructField]) -> None:
        """Widen the table.  Rows and versions written before hold NULL in these columns."""
        if fields:
            wider = T.StructType([*self.schema.fields, *[T.StructField(f.name, f.dataType) for f in fields]])
            self._append_history([{"timestamp": _now(), "operation": "ADD COLUMNS", "schema": wider.json()}])

    def _version_row(self, version: int) -> T.Row:
        for r in self.versions():
            if r.version == version:
                return r
        raise UnknownVersionError(
            f"{self.layer}.{self.name} has no version {version} (head {self.head()})")

    def read(self, version: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """The table as it was at ``version`` (default: the head), or only its rows whose
        keys ``of`` holds."""
        if version is None:
            version = self.head()
            if version is None:
                raise UnknownVersionError(f"{self.layer}.{self.name} has not been created")
        row = self._version_row(version)
        if row.snapshot:
            return self._only(self._snapshot(version), of)
        base = max(r.version for r in self.versions() if r.snapshot and r.version <= version)
        changes = [r.version for r in self.versions() if base < r.version <= version]
        return self._resolve(base, changes, of)

    def _only(self, rows: DataFrame, of: DataFrame | None) -> DataFrame:
        return rows if of is None else rows.join(of.select(*self.keys), self.keys, "left_semi").select(*rows.columns)

    def _changed(self, versions: Sequence[int]) -> DataFrame:
        """The rows of these versions after a snapshot, each with its version and ``GONE``."""
        schema, parts = self.schema, []
        upserts = [r.version for r in self.versions() if r.version in versions and r.operation == "UPSERT"]
        sets = [v for v in versions if v not in upserts]
        if sets:
            with_version = T.StructType([*schema.fields, T.StructField(GONE, T.BooleanType()),
                                         T.StructField("version", T.LongType())])
            parts.append(self.spark.read.schema(with_version).option("basePath", self.changes_path)
                             .parquet(*[f"{self.changes_path}/version={v}" for v in sets]))
        # Every upsert run ends with a snapshot, so these versions are of one run.
        if upserts:
            end = min(r.version for r in self.versions() if r.snapshot and r.version >= max(upserts))
            parts.append(self._upserted(end).filter(F.col("version").isin(upserts)))
        return reduce(DataFrame.unionByName, parts)

    def _upserted(self, end: int) -> DataFrame:
        """All rows of the upsert run that ends at version ``end``."""
        return (self.spark.read.schema(T.StructType([*self.schema.fields, *_MARKS.fields])).parquet(self._upsert_path(end))
                    .select(*self.schema.names, F.lit(False).alias(GONE), F.col(AT).alias("version")))

    def _resolve(self, base: int, changes: Sequence[int], of: DataFrame | None = None) -> DataFrame:
        """Snapshot ``base`` plus change sets, keeping per key the highest
        version's row unless that takes the key out; rows with a NULL key part
        are all kept."""
        snapshot = self._snapshot(base)
        if not changes:
            return self._only(snapshot, of)
        snapshot = (snapshot.withColumn(GONE, F.lit(False))
                            .withColumn("version", F.lit(base).cast("bigint")))
        # Rows that are not asked for go before the shuffle.
        both = self._only(snapshot.unionByName(self._changed(changes)), of)
        newest = F.max("version").over(Window.partitionBy(*self.keys))
        keep = key_has_null(self.keys) | (F.col("version") == newest)
        return (both.withColumn("__keep", keep).filter("__keep")
                    .filter(~F.coalesce(GONE, F.lit(False))).drop("__keep", GONE, "version"))

    # writes ----------------------------------------------------------------

    def _write_snapshot(self, df: DataFrame, version: int) -> int:
        path = self._snapshot_path(version)
        df.write.mode("overwrite").parquet(path)
        # The row count comes from the written files' footers.
        return self.spark.read.schema(self.schema).parquet(path).count()

    def overwrite(self, df: DataFrame, timestamp: dt.datetime | None = None) -> int:
        """Replace the contents with ``df`` as a new snapshot version (version
        0 when the table is new).  Returns the version written."""
        if self.exists():
            df = conform(df, self.schema)
            version, operation, schema_json = self.head() + 1, "OVERWRITE", None
        else:
            version, operation, schema_json = 0, "CREATE", df.schema.json()
        path = self._snapshot_path(version)
        df.write.mode("overwrite").parquet(path)
        total = self.spark.read.schema(df.schema).parquet(path).count()
        self._append_history([{"version": version, "timestamp": timestamp or _now(),
                               "operation": operation, "rows_total": total,
                               "rows_inserted": 0, "rows_updated": 0, "rows_null_key": 0,
                               "snapshot": True, "changes": False, "schema": schema_json}])
        self.register_view()
        return version

    def stage_changes(self, changes: DataFrame, gone: str) -> DataFrame:
        """Write ``changes`` for the next version and return them as written.  Readers do
        not see them until ``apply_changes`` is called without any."""
        path = f"{self.changes_path}/version={self.head() + 1}"
        conform(changes, self.schema, keep=[gone]).withColumnRenamed(gone, GONE).write.mode("overwrite").parquet(path)
        written = T.StructType([*self.schema.fields, T.StructField(GONE, T.BooleanType())])
        return self.spark.read.schema(written).parquet(path).withColumnRenamed(GONE, gone)

    def apply_changes(self, changes: DataFrame | None = None, gone: str = GONE,
                      timestamp: dt.datetime | None = None,
                      source_version: int | None = None) -> int:
        """Put each row in place of the one with its key, or take the key out where
        the column ``gone`` is true, as a new version that holds only the changes.

        Keys must be unique and not NULL.  Nothing is counted, so the version has no
        row counts; ``overwrite(read())`` writes the next snapshot.  ``source_version``
        records the version of the table that the changes follow from.  Without
        ``changes``, those that ``stage_changes`` wrote last are taken.
        """
        version = self.head() + 1
        if changes is not None:
            self.stage_changes(changes, gone)
        self._append_history([{"version": version, "timestamp": timestamp or _now(),
                               "operation": "CHANGE", "source_version": source_version,
                               "snapshot": False, "changes": True}])
        return version

    def restore(self, version: int, timestamp: dt.datetime | None = None) -> int:
        """Make ``version`` current by writing it again as a new version.
        Later versions stay readable.  Unknown versions raise and add nothing."""
        self._version_row(version)
        new_version = self.head() + 1
        total = self._write_snapshot(self.read(version), new_version)
        self._append_history([{"version": new_version, "timestamp": timestamp or _now(),
                               "operation": "RESTORE", "source_version": version,
                               "rows_total": total, "rows_inserted": 0, "rows_updated": 0,
                               "rows_null_key": 0, "snapshot": True, "changes": False}])
        self.register_view()
        return new_version

    def upsert(self, df: DataFrame, batch_stamp: dt.datetime | None = None,
               timestamp: dt.datetime | None = None) -> BatchOutcome:
        """Upsert one batch: matched keys take the batch row in every column,
        new keys are inserted, other rows are kept.  Exact repeats count once;
        a non-null key with two different rows rejects the whole batch."""
        stamp = batch_stamp or timestamp or _now()
        tagged = df.withColumn("__batch", F.lit(stamp).cast("timestamp"))
        outcomes = self.upsert_batches(tagged, "__batch", timestamp=timestamp,
                                       batch_in_table=False)
        if not outcomes:
            raise ValueError("batch was already applied")
        outcome = outcomes[0]
        if outcome.status == "rejected":
            raise ConflictingKeysError(
                f"{self.layer}.{self.name}: a key holds two different rows in the batch")
        return outcome

    def applied_until(self) -> dt.datetime | None:
        """Stamp of the newest batch applied or rejected so far."""
        stamps = [r.batch_stamp for r in self._load_history()
                  if r.batch_stamp is not None and r.operation in ("UPSERT", "REJECT")]
        return max(stamps) if stamps else None

    def upsert_batches(self, df: DataFrame, batch: str,
                       timestamp: dt.datetime | None = None,
                       batch_in_table: bool = True) -> list[BatchOutcome]:
        """Apply every batch of ``df`` newer than the last one applied, in
        increasing ``batch`` order, each as its own version.

        A batch in which a non-null key holds two different rows is rejected
        and recorded; later batches still apply.  However many batches are pending, their
        rows are shuffled once, by key, and once more if a batch is rejected.  Into an
        empty table they are written once; otherwise a new head snapshot follows.
        """
        if not self.keys:
            raise ValueError(f"{self.layer}.{self.name} has no key to upsert on")
        schema = self.schema
        table_cols = [f.name for f in schema.fields]
        timestamp = timestamp or _now()
        done = self.applied_until()
        pending = df if done is None else df.filter(F.col(batch).isNull() | (F.col(batch) > F.lit(done)))
        rows_of = {r[0]: r[1] for r in pending.groupBy(batch).count().collect()}
        if None in rows_of:
            raise ValueError(f"{self.name}: rows without a batch stamp in {batch}")
        stamps = sorted(rows_of)
        if not stamps:
            return []
        tagged = pending.withColumn("__batch_key", F.col(batch))
        if not batch_in_table:
            tagged = tagged.drop(batch)
        rows = conform(tagged, schema, keep=["__batch_key"])
        head, rejected, stats = self.head(), set(), {}
        total = self.read(head).count()
        outcomes: list[BatchOutcome] = []
        history: list[dict] = []
        while accepted := [s for s in stamps if s not in rejected]:
            version_of = {s: head + i for i, s in enumerate(accepted, start=1)}
            stats = self._write_upserts(rows, head, version_of, total, sum(rows_of[s] for s in accepted))
            clashing = {s for s, v in version_of.items() if stats[v].clashes}
            if not clashing:
                break
            rejected |= clashing
        if accepted:
            last = version_of[accepted[-1]]
            filled = total == 0 and self._version_row(head).snapshot
            if not filled:
                snapshot_total = self._write_snapshot(self._with_upserts(head, last), last)
            for s in accepted:
                v = version_of[s]
                ins, upd, nulls = stats[v].ins, stats[v].upd, stats[v].nulls
                total += ins
                outcomes.append(BatchOutcome(s, "applied", v, ins, upd, total, nulls))
                history.append({"version": v, "timestamp": timestamp, "operation": "UPSERT",
                                "batch_stamp": s, "rows_total": total, "rows_inserted": ins,
                                "rows_updated": upd, "rows_null_key": nulls,
                                "snapshot": v == last, "changes": True})
            if not filled and snapshot_total != total:
                raise RuntimeError(f"{self.name}: snapshot holds {snapshot_total} rows, "
                                   f"change sets imply {total}")
        for s in sorted(rejected):
            outcomes.append(BatchOutcome(s, "rejected", None))
            history.append({"version": None, "timestamp": timestamp, "operation": "REJECT",
                            "batch_stamp": s})
        self._append_history(history)
        self.register_view()
        return sorted(outcomes, key=lambda o: o.batch_stamp)

    def _with_upserts(self, head: int, end: int) -> DataFrame:
        """The table at ``head`` with the rows that stay of the upsert run ending at ``end``."""
        new = (self.spark.read.schema(T.StructType([*self.schema.fields, *_MARKS.fields]))
                   .parquet(self._upsert_path(end)).filter(STAYS).select(*self.schema.names))
        return self.read(head).join(new.select(*self.keys), self.keys, "left_anti").select(*new.columns).unionByName(new)

    def _write_upserts(self, rows: DataFrame, head: int, version_of: dict, held: int, pending: int) -> dict[int, T.Row]:
        """Write the ``pending`` rows of these batches, exact repeats once, with their marks.
        The table holds ``held`` rows before.

        Returns for each version its keys inserted (rows with a NULL key included), keys
        updated, rows with a NULL key, and rows that differ from another one of their key.
        """
        mapping = self.spark.createDataFrame(list(version_of.items()), T.StructType([
            T.StructField("__batch_key", T.TimestampType()), T.StructField(AT, T.LongType())]))
        new = rows.join(F.broadcast(mapping), "__batch_key").drop("__batch_key")
        if held:
            before = self.read(head).select(*self.keys, F.lit(head).cast("bigint").alias(AT))
            new = new.unionByName(before, allowMissingColumns=True)
        null_key, by_key = key_has_null(self.keys), Window.partitionBy(*self.keys)
        ordered = by_key.orderBy(AT, "__row")
        same_batch = F.coalesce(F.lag(AT).over(ordered) == F.col(AT), F.lit(False))
        same_row = F.lag("__row").over(ordered) == F.col("__row")
        # Whole rows are dealt by key and hashed after that: hashes do not compress.
        marked = (new.repartition(parts_of(held + pending), *self.keys).withColumn("__row", row_hash(new))
                     .withColumns({"__repeats": same_batch & same_row, CLASHES: same_batch & ~same_row & ~null_key,
                                   KNOWN: (F.min(AT).over(by_key) < F.col(AT)) & ~null_key,
                                   STAYS: (F.max(AT).over(by_key) == F.col(AT)) | null_key})
                     .filter((F.col(AT) > head) & ~F.col("__repeats")))
        path = self._upsert_path(max(version_of.values()))
        marked.select(*self.schema.names, *_MARKS.names).write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, *_MARKS.fields])).parquet(path)
        return {r[AT]: r for r in written.groupBy(AT).agg(
            F.count_if(~F.col(KNOWN)).alias("ins"), F.count_if(KNOWN).alias("upd"),
            F.count_if(null_key).alias("nulls"), F.count_if(CLASHES).alias("clashes")).collect()}

    def register_view(self) -> None:
        head = self.head()
        if head is None:
            return
        row = self._version_row(head)
        if row.snapshot and self._is_filled_by(head):
            columns = ", ".join(f"`{c}`" for c in self.schema.names)
            self._register(f"SELECT {columns} FROM {_quoted_path(self._upsert_path(head))} WHERE {STAYS}")
        elif row.snapshot:
            self._register(f"SELECT * FROM {_quoted_path(self._snapshot_path(head))}")


class LayerStore:
    """All layer tables under one root folder.

    ``database_prefix`` is prepended to the layer names used as Spark
    databases, so several stores can be registered in one session.
    """

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database_prefix = database_prefix
        if database_prefix and not _IDENTIFIER.match(database_prefix + "x"):
            raise ValueError(f"invalid database prefix {database_prefix!r}")

    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(conf).exists(p))

    def bronze(self, name: str) -> BronzeTable:
        return BronzeTable(self, name)

    def silver(self, name: str, keys: Sequence[str]) -> VersionedTable:
        return VersionedTable(self, "silver", name, keys)

    def gold(self, name: str) -> VersionedTable:
        return VersionedTable(self, "gold", name)

    def table(self, layer: str, name: str, keys: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self, layer, name, keys)
