"""Schema descriptions shipped with the package (Spark's JSON form of a StructType).

Job descriptions name their schema files relative to this folder.  Packaged files are
read on the driver; descriptions kept on shared storage are read with
:func:`reviewhouse.sources.schemas.load_schema`.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql.types import StructType

from reviewhouse.sources.schemas import schema_from_text


def packaged_text(name: str) -> str:
    """The text of a file shipped in this folder."""
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def packaged_schema(name: str) -> StructType:
    """A schema description shipped with the package."""
    return schema_from_text(packaged_text(name))


def packaged_job(name: str) -> tuple[StructType, StructType]:
    """``(input_schema, output_schema)`` of a packaged job description record."""
    record = json.loads(packaged_text(name).splitlines()[0])
    return packaged_schema(record["input_schema"]), packaged_schema(record["output_schema"])
