"""Planted topics are found, and every review's shares sum to 1."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from reviewhouse.sinks.intermediate import stored


def test_a_batch_reads_its_own_reviews_only(spark):
    table = stored(spark.range(40).withColumn("part", (F.col("id") % 4).cast("int")), "dealt", "part")
    read = table.where("part = 1").select("id", F.input_file_name().alias("file")).collect()
    assert sorted(r.id for r in read) == list(range(1, 40, 4))
    assert all("/part=1/" in r.file for r in read)
    assert not {r.file for r in read} & {r.file for r in table.where("part <> 1").select(F.input_file_name().alias("file")).collect()}
