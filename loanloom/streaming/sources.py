"""Streaming file sources that read a folder recursively.

Files must be moved into place atomically. ``files_per_batch`` only rate-limits a backlog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loanloom.schema import NUMBERED_TAPE_COLUMNS
from loanloom.sources.csv_files import CsvLayout, group_files_by_header, require_columns
from loanloom.sources.tape_files import cast_record_no


def parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files using one of the schemas in ``loanloom.schema``."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def tape_stream(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    files_per_batch: int | None = None,
    line_ending: str | None = None,
) -> DataFrame:
    """Stream loan tape CSV files with a fixed layout. A header mismatch fails the stream.

    ``columns`` and ``line_ending`` are inferred from existing files by default. If there are no
    files yet, the columns default to the required tape columns.
    """
    inferred_layout = next(
        iter(group_files_by_header(spark, folder)), CsvLayout(NUMBERED_TAPE_COLUMNS)
    )
    layout = CsvLayout(
        tuple(columns or inferred_layout.columns),
        line_ending or inferred_layout.line_ending,
    )
    require_columns(
        layout.columns, NUMBERED_TAPE_COLUMNS, "The layout of a tape stream"
    )
    reader = _build_stream_reader(spark, files_per_batch).options(
        **layout.options(True), enforceSchema=False
    )
    return cast_record_no(reader.schema(layout.schema()).csv(folder))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
