"""Delimited lists held in one text value (categories, friends, elite years)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewhouse.functions.text import ColumnOrName, _col


def split_items(
    c: ColumnOrName, separator: str = ",", strip: Callable[[Column], Column] = F.trim
) -> Column:
    """Split on ``separator``, strip every item (spaces by default) and drop empty items.

    Returns an array column; NULL input gives NULL.
    """
    parts = F.split(_col(c), separator)
    trimmed = F.transform(parts, lambda item: strip(item))
    return F.filter(trimmed, lambda item: item != F.lit(""))
