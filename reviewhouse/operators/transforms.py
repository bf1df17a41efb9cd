"""Schema-driven and SQL-driven reshaping of a source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Text accepted as a number: optional sign, digits and, for fractional types, an
# optional fraction.  Exponents, NaN, infinities and surrounding spaces are rejected.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

from reviewhouse.functions.timefmt import strict_date, strict_timestamp


class SchemaMismatch(ValueError):
    """The input cannot supply a non-nullable field of the output schema."""


def _convert(c: Column, source: DataType, target: DataType, strict: bool) -> Column:
    if source == target:
        return c
    if strict and isinstance(source, StringType) and isinstance(target, (TimestampNTZType, TimestampType, DateType)):
        return c.cast(target)
    if isinstance(source, StringType) and isinstance(target, (TimestampNTZType, TimestampType)):
        parsed = strict_timestamp(c)
        return parsed if isinstance(target, TimestampNTZType) else parsed.cast(target)
    if isinstance(source, StringType) and isinstance(target, DateType):
        return strict_date(c)
    if isinstance(source, StringType) and isinstance(target, BooleanType):
        known = F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))
        bad = F.raise_error(F.concat(F.lit("not a boolean: "), c)).cast("boolean")
        return known.when(c.isNotNull(), bad) if strict else known
    if strict:
        return c.cast(target)
    if isinstance(source, StringType) and isinstance(target, IntegralType):
        return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(target))
    if isinstance(source, StringType) and isinstance(target, (DoubleType, FloatType, DecimalType)):
        return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(target))
    return c.try_cast(target)


def schema_transform(df: DataFrame, output: StructType, strict: bool = False) -> DataFrame:
    """Select, order and convert ``df`` to ``output`` by column name (case-sensitive).

    Input columns not in ``output`` are dropped.  An output field missing from the input
    is filled with NULL when nullable and is an error when not.  With ``strict=False``
    a value that cannot be converted becomes NULL (text becomes a number only in plain
    decimal form); with ``strict=True`` Spark's cast applies and a bad value, or
    NULL in a required field, raises.
    Text becomes a timestamp or date only when it is exactly ``yyyy-MM-dd HH:mm:ss``
    (or ``yyyy-MM-dd``) and valid, and a boolean only from ``1`` or ``0``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in output.fields:
        if field.name in types:
            value = _convert(F.col(f"`{field.name}`"), types[field.name], field.dataType, strict)
        elif field.nullable:
            value = F.lit(None).cast(field.dataType)
        else:
            raise SchemaMismatch(f"required output field {field.name!r} is absent from the input")
        if strict and not field.nullable:
            missing = F.raise_error(F.lit(f"required field {field.name} is NULL")).cast(field.dataType)
            value = F.coalesce(value, missing)
        cols.append(value.alias(field.name, metadata=field.metadata))
    return df.select(*cols)


def sql_transform(
    df: DataFrame, view: str, query: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Register ``df`` as temporary view ``view``, run ``query`` and name the result by position."""
    df.createOrReplaceTempView(view)
    out = df.sparkSession.sql(query)
    if names is not None:
        if len(names) != len(out.columns):
            raise ValueError(f"query returns {len(out.columns)} columns but {len(names)} names were given")
        out = out.toDF(*names)
    return out
