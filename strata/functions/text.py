"""Column expressions for the raw text the source system writes.

Every function returns a built-in Spark ``Column`` so it stays inside
whole-stage code generation, except ``nfc``: Spark has no Unicode
normalisation, so it is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The pandas functions below run in Python workers, which need not have this
# package installed: pickle this module's functions by value so the code
# travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The token the source system writes for a missing value.
NULL_TOKEN = "\\N"

# Patterns end with \z, as $ also matches before a final line break.
# Optional minus sign and decimal digits: the text of a base-10 integer.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional minus sign, digits, and optionally a dot and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A timed lap or session: minutes, two-digit seconds, three-digit millis.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str, type_name: str = "int") -> Column:
    """The text read as a base-10 integer; NULL for NULL, ``\\N``, other text
    or a value outside the range of ``type_name``."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def is_integer_text(c: Column | str, type_name: str = "int") -> Column:
    """True when the text is a base-10 integer within ``type_name``."""
    return integer_text(c, type_name).isNotNull()


def is_place(c: Column | str, place: int) -> Column:
    """True when the position text reads as the integer ``place``.

    ``\\N``, NULL and non-integer text such as ``1.0`` never match.
    """
    return F.coalesce(integer_text(c) == F.lit(place), F.lit(False))


def null_token_to_null(c: Column | str) -> Column:
    """NULL where the source wrote its missing-value token."""
    c = _col(c)
    return F.when(c != F.lit(NULL_TOKEN), c)


def lap_time_ms(c: Column | str) -> Column:
    """``M:SS.mmm`` text read as milliseconds; NULL for any other text."""
    c = _col(c)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1).cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3).cast("bigint")
    return F.when(c.rlike(LAP_TIME_PATTERN),
                  minutes * 60000 + seconds * 1000 + millis)


def lap_time_text(ms: Column | str) -> Column:
    """Milliseconds written as ``M:SS.mmm`` (minutes unpadded)."""
    ms = _col(ms).cast("bigint")
    return F.format_string(
        "%d:%02d.%03d",
        F.floor(ms / 60000).cast("bigint"),
        F.floor((ms % 60000) / 1000).cast("bigint"),
        (ms % 1000).cast("bigint"),
    )


def display_name(forename: Column | str = "forename",
                 surname: Column | str = "surname") -> Column:
    """Forename, one blank, surname, exactly as stored; NULL if a part is."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Spark has no built-in for it)."""
    return text.map(lambda v: unicodedata.normalize("NFC", v)
                    if isinstance(v, str) else v)


def name_key(forename: Column | str = "forename",
             surname: Column | str = "surname") -> Column:
    """Matching key for names: parts trimmed of blanks, Unicode NFC, lower
    case; NULL if either part is NULL.

    Spark's ``trim`` only strips spaces, so both ends are stripped of any
    white space with a regular expression.
    """
    def part(c: Column | str) -> Column:
        stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
        return F.lower(nfc(stripped))
    return F.concat(part(forename), F.lit(" "), part(surname))
