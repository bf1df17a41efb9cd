"""Destination settings for the warehouse loads.

Settings can be built directly or read from Spark configuration keys under a prefix
(``spark.custom.db.`` by default, so a job can be configured at submit time with
``--conf spark.custom.db.url=...``).  They are checked before any data is read, and the
password never appears in ``repr``, logs or error messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.custom.db."

# Destination types; names are matched case-sensitively.
REDSHIFT = "redshift"
SNOWFLAKE = "snowflake"
JDBC = "jdbc"
PARQUET = "parquet"
DESTINATION_TYPES = (REDSHIFT, SNOWFLAKE, JDBC, PARQUET)

# Spark data source names of the two warehouse connectors.
REDSHIFT_FORMAT = "com.databricks.spark.redshift"
SNOWFLAKE_FORMAT = "net.snowflake.spark.snowflake"

_REQUIRED = {
    REDSHIFT: ("url", "user", "password", "name", "schema", "tempdir"),
    SNOWFLAKE: ("url", "user", "password", "name", "schema", "warehouse"),
    JDBC: ("url",),
    PARQUET: ("url",),
}


class SettingsError(ValueError):
    """Destination settings are missing or invalid."""


@dataclass(frozen=True)
class Secret:
    """A value that must never be printed."""

    value: str = field(repr=False)

    def __repr__(self) -> str:
        return "Secret(***)"

    __str__ = __repr__


@dataclass(frozen=True)
class Destination:
    """Where loaded tables go.

    * ``parquet``: ``url`` is a folder; a table is ``<url>/<schema>/<table>`` (or
      ``<url>/<table>`` without a schema).
    * ``jdbc``: any database with a JDBC driver on the classpath.
    * ``redshift``: bulk load through a gzip CSV staging folder ``tempdir``; the
      table is ``schema.table`` in database ``name`` at ``url``.
    * ``snowflake``: database ``name``, schema ``schema`` and compute warehouse
      ``warehouse`` at ``url``.
    """

    type: str = REDSHIFT
    url: str | None = None
    user: str | None = None
    password: Secret | None = None
    name: str | None = None
    schema: str | None = None
    warehouse: str | None = None
    tempdir: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.password, str):
            object.__setattr__(self, "password", Secret(self.password))

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = CONF_PREFIX) -> Destination:
        """Read settings from the session configuration; the type defaults to redshift."""
        conf = spark.sparkContext.getConf()

        def get(key: str) -> str | None:
            value = conf.get(prefix + key, None)
            if value is None:
                value = spark.conf.get(prefix + key, None)
            return value

        password = get("password")
        return cls(
            type=get("type") or REDSHIFT,
            url=get("url"),
            user=get("user"),
            password=Secret(password) if password is not None else None,
            name=get("name"),
            schema=get("schema"),
            warehouse=get("warehouse"),
            tempdir=get("tempdir"),
        )

    def validate(self) -> Destination:
        """Raise :class:`SettingsError` unless every setting the type needs is present."""
        if self.type not in DESTINATION_TYPES:
            raise SettingsError(
                f"invalid destination type {self.type!r}; must be one of {', '.join(DESTINATION_TYPES)}"
            )
        missing = [k for k in _REQUIRED[self.type] if not getattr(self, k)]
        if missing:
            raise SettingsError(
                f"destination type {self.type!r} requires {', '.join(CONF_PREFIX + k for k in missing)}"
            )
        return self

    def table_location(self, table: str) -> str:
        """The path (parquet) or qualified name (databases) of a destination table."""
        if self.type == PARQUET:
            base = self.url.rstrip("/")
            return f"{base}/{self.schema}/{table}" if self.schema else f"{base}/{table}"
        if self.type == SNOWFLAKE:
            return table
        return f"{self.schema}.{table}" if self.schema else table

    def connector_options(self, table: str) -> dict[str, str]:
        """Options for the warehouse connector data source writing ``table``."""
        secret = self.password.value if self.password else None
        if self.type == REDSHIFT:
            return {
                "url": f"{self.url}/{self.name}",
                "user": self.user,
                "password": secret,
                "dbtable": self.table_location(table),
                "tempdir": self.tempdir,
                "forward_spark_s3_credentials": "true",
                "tempformat": "CSV GZIP",
            }
        if self.type == SNOWFLAKE:
            return {
                "sfUrl": self.url,
                "sfUser": self.user,
                "sfPassword": secret,
                "sfDatabase": self.name,
                "sfSchema": self.schema,
                "sfWarehouse": self.warehouse,
                "dbtable": table,
            }
        raise SettingsError(f"destination type {self.type!r} has no connector")


def parquet_destination(folder: str, schema: str | None = None) -> Destination:
    """A file destination: each table is a Parquet folder under ``folder``."""
    return Destination(type=PARQUET, url=folder, schema=schema).validate()
