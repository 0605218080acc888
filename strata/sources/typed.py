"""Typed reads of raw landing text: ``\\N`` to NULL, numeric text to numbers.

Validation rides in the same pass as the conversion: an invalid value makes
the query fail with ``raise_error`` naming the column, so a bad source never
yields rows and no separate checking job is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, NULL_TOKEN

_INTEGRAL = {"int", "bigint", "smallint", "tinyint"}


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(NULL_TOKEN))


def value_fits(c: Column, type_name: str) -> Column:
    """True when the text is NULL, ``\\N``, or a valid literal of the type:
    integers are an optional minus sign and digits within range; doubles may
    add a dot and digits."""
    if type_name in _INTEGRAL:
        valid = c.rlike(INTEGER_PATTERN) & c.try_cast(type_name).isNotNull()
    elif type_name == "double":
        valid = c.rlike(DECIMAL_PATTERN)
    else:
        raise ValueError(f"no text rule for type {type_name}")
    return _missing(c) | valid


def typed_value(c: Column, type_name: str) -> Column:
    return F.when(~_missing(c), c.cast(type_name))


def read_typed(df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Convert ``declared`` text columns to their types and turn ``\\N`` into
    NULL in every text column; other columns keep their type and bytes.

    A value that is neither NULL, ``\\N`` nor a valid literal fails the query
    with an error naming the column, whichever columns the query uses.
    """
    faults = [F.when(~value_fits(F.col(n), t), F.concat(F.lit(f"column {n}: value does not fit {t}: "), F.col(n)))
              for n, t in declared.items() if n in df.columns]
    if faults:
        fault = F.coalesce(*faults)
        df = df.filter(F.when(fault.isNotNull(), F.raise_error(fault).cast("boolean")).otherwise(F.lit(True)))
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in declared:
            # The plan may compute a column before the filter: a bad value must not fail there.
            t = declared[f.name]
            out.append(F.when(~_missing(c), c.try_cast(t)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.when(c != F.lit(NULL_TOKEN), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def first_bad_column(columns: Sequence[tuple[str, str]]) -> Column:
    """Name of the first column (in the given order) holding an invalid value."""
    return F.coalesce(*[F.when(~value_fits(F.col(c), t), F.lit(c)) for c, t in columns])


def split_bad_rows(df: DataFrame, columns: Sequence[tuple[str, str]],
                   key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(good rows typed, bad rows with key, stamp, bad_column, raw_value).

    Every input row lands on exactly one side.
    """
    tagged = df.withColumn("__bad", first_bad_column(columns))
    good = read_typed(tagged.filter(F.col("__bad").isNull()).drop("__bad"), dict(columns))
    raw = F.coalesce(*[F.when(F.col("__bad") == F.lit(c), F.col(c)) for c, _ in columns])
    bad = (tagged.filter(F.col("__bad").isNotNull())
                 .select(*key, F.col("__bad").alias("bad_column"), raw.alias("raw_value")))
    return good, bad
