"""Column-level functions: parsing the source's raw text, names and keys."""

from strata.functions.text import (
    NULL_TOKEN,
    display_name,
    integer_text,
    is_integer_text,
    is_place,
    lap_time_ms,
    lap_time_text,
    name_key,
    null_token_to_null,
)

__all__ = [
    "NULL_TOKEN", "display_name", "integer_text", "is_integer_text",
    "is_place", "lap_time_ms", "lap_time_text", "name_key",
    "null_token_to_null",
]
