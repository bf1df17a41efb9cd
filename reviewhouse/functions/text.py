"""Text measures used by the length rules and the width audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points (an emoji or a line break counts one); NULL stays NULL."""
    return F.length(_col(c)).cast("bigint")


def byte_length(c: ColumnOrName) -> Column:
    """Length in UTF-8 bytes; NULL stays NULL."""
    return F.octet_length(_col(c)).cast("bigint")


LENGTH_UNITS = ("chars", "bytes")


def fits_length(c: ColumnOrName, limit: int, unit: str = "chars") -> Column:
    """True when the text has at most ``limit`` code points (or UTF-8 bytes with ``unit="bytes"``).

    NULL text gives NULL, which a ``where`` treats as false: NULL rows drop while the
    empty string is kept.  The bound is inclusive and nothing is truncated.  Count
    bytes when the destination sizes text columns in bytes.
    """
    if unit not in LENGTH_UNITS:
        raise ValueError(f"unknown length unit {unit!r}; expected one of {LENGTH_UNITS}")
    measure = F.length if unit == "chars" else F.octet_length
    return measure(_col(c)) <= F.lit(limit)


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
