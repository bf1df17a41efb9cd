"""Strict parsing of date text and the calendar keys the reports group by.

Source dates are text.  A value counts as a time only when it is exactly
``yyyy-MM-dd HH:mm:ss`` and names a real calendar date and time; anything else
(slashes, date only, month 13, hour 99, surrounding spaces) gives NULL instead of an
error.  Parsing goes through ``try_make_timestamp_ntz`` so the result is a timestamp
without time zone and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewhouse.functions.text import ColumnOrName, _col

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_OR_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# English three-letter day names, Monday first (ISO-8601 order).
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def strict_timestamp(c: ColumnOrName) -> Column:
    """TIMESTAMP_NTZ for text that is exactly ``yyyy-MM-dd HH:mm:ss`` and valid, else NULL.

    One anchored pattern match fixes every field's position, so the fields are then
    cut out by position rather than by further pattern matches.
    """
    c = _col(c)
    y, mo, d = _digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2)
    h, mi, sec = _digits(c, 12, 2), _digits(c, 15, 2), _digits(c, 18, 2)
    # make_timestamp rolls a seconds value of 60 into the next minute; reject it instead.
    return F.when(c.rlike(TIMESTAMP_TEXT) & (sec < 60), F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def strict_date(c: ColumnOrName) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` with a real date.

    The time part, when present, must have the right shape but is otherwise ignored.
    """
    c = _col(c)
    y, m, d = _digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2)
    midnight = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DATE_OR_TIMESTAMP_TEXT), F.to_date(midnight))


def month_key(ts: ColumnOrName) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Seconds since 1970 of a timestamp without time zone; no day is longer or shorter than another."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def iso_week(ts: ColumnOrName) -> Column:
    """ISO-8601 week number (1 to 53; weeks start Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(_col(ts)).cast("bigint")


def day_abbrev(ts: ColumnOrName) -> Column:
    """English three-letter day name of a timestamp, independent of the JVM locale."""
    # dayofweek is 1 for Sunday through 7 for Saturday.
    names = F.array(*[F.lit(n) for n in ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")])
    return F.element_at(names, F.dayofweek(_col(ts)))


def normalize_day_name(c: ColumnOrName) -> Column:
    """Map a day name given in any case with surrounding spaces to Mon..Sun, else NULL."""
    names = F.create_map(*[x for name in DAY_NAMES for x in (F.lit(name.lower()), F.lit(name))])
    return F.try_element_at(names, F.lower(F.trim(_col(c))))
