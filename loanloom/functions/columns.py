"""Helpers for building column expressions."""

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

ENTRIES_PER_MAP = 16


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def nested_literal(value: Mapping | Sequence, spark_type: str) -> Column:
    """Encode a nested Python value as a single literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def translate(
    text: ColumnOrName, values: Mapping[str, object], value_type: str
) -> Column:
    """Look up ``text`` in ``values``, returning null if the key is missing.

    Spark map lookups are linear scans, so a large mapping is hash-bucketed into small maps.
    """
    buckets = [{} for _ in range(1 + len(values) // ENTRIES_PER_MAP)]
    for key, value in values.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_index = F.crc32(as_column(text).cast("binary")) % len(buckets)
    bucket = nested_literal(buckets, f"array<map<string,{value_type}>>")[
        bucket_index.cast("int")
    ]
    return F.try_element_at(bucket, text)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
