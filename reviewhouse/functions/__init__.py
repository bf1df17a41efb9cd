"""Column expressions built only from Spark's built-in functions (JVM side, codegen'd)."""

from reviewhouse.functions.lists import split_items
from reviewhouse.functions.text import byte_length, char_length, fits_length, strip_space
from reviewhouse.functions.timefmt import (
    DAY_NAMES,
    day_abbrev,
    epoch_seconds,
    iso_week,
    month_key,
    normalize_day_name,
    strict_date,
    strict_timestamp,
)

__all__ = [
    "DAY_NAMES",
    "byte_length",
    "char_length",
    "day_abbrev",
    "epoch_seconds",
    "fits_length",
    "iso_week",
    "month_key",
    "normalize_day_name",
    "split_items",
    "strict_date",
    "strict_timestamp",
    "strip_space",
]
