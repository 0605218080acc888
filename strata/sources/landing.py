"""The landing zone: one Parquet table per source table, as delivered.

Landing tables keep the source's column names and raw text (missing values
are often the text ``\\N``).  Every data table carries ``extract_ts``, the
extract (batch) each row arrived in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.csv import read_csv, read_plain_csv
from strata.sources.manifest import TableSpec


class LandingZone:
    """Reads landing tables named ``<root>/<table>.parquet``.

    Reading is lazy: a scan is only planned, so Catalyst pushes filters and
    column selections of later operators into it.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    @cached_property
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return root.getFileSystem(conf), jvm

    def exists(self, table: str) -> bool:
        """True if the landing table was delivered."""
        fs, jvm = self._fs
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(table))))

    def table(self, table: str) -> DataFrame:
        """The landing table as delivered (all extracts, repeats included)."""
        return self.spark.read.parquet(self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        return self.table(table)


class CsvLanding(LandingZone):
    """Landing tables delivered as headed CSV, under the manifest's file names.

    Unless ``schemas`` has the table, its columns get the types that ``read_plain_csv``
    finds; ``null_value`` and ``multi_line`` are those of ``read_csv``.
    """

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec],
                 schemas: Mapping[str, T.StructType] | None = None,
                 null_value: str | None = None, multi_line: bool = False):
        super().__init__(spark, root)
        self.files = {s.table_name: s.file_name for s in specs}
        self.schemas = schemas or {}
        self.options = {"null_value": null_value, "multi_line": multi_line}

    def path(self, table: str) -> str:
        return f"{self.root}/{self.files[table]}"

    def table(self, table: str) -> DataFrame:
        schema = self.schemas.get(table)
        if schema is None:
            return read_plain_csv(self.spark, self.path(table), **self.options)
        return read_csv(self.spark, self.path(table), schema, **self.options)


def landing(spark: SparkSession, source_dir: str) -> LandingZone:
    """Shorthand used by the jobs: the landing zone at ``source_dir``."""
    return LandingZone(spark, source_dir)
