"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.documents import text_or_empty
from loanloom.sources.filesystem import Location
from loanloom.sources.scratch import create_scratch_folder

# Takes a record batch and returns the output columns in schema order.
BatchFunction = Callable[[pa.RecordBatch], Sequence]

BATCH_TEXT_BYTES = 4 * 2**20
PACKAGE = "loanloom"
ARCHIVE = f"{PACKAGE}-tasks.zip"


def map_text_batches(
    df: DataFrame, func: BatchFunction, schema: str, text: str = "text"
) -> DataFrame:
    """Apply ``func`` to batches of a few megabytes of unsplit, non-null, valid UTF-8 texts."""

    def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_bytes = np.cumsum(pc.binary_length(batch[text]).to_numpy())
            starts = np.flatnonzero(
                np.diff(cumulative_bytes // BATCH_TEXT_BYTES, prepend=-1)
            )
            for start, length in zip(starts, np.diff(starts, append=len(batch))):
                yield batch.slice(start, length)

    return _map_in_arrow(
        df.withColumn(text, F.make_valid_utf8(text_or_empty(text))),
        rebatch_by_size,
        func,
        schema,
    )


def map_group_batches(
    df: DataFrame,
    group_col: str,
    func: BatchFunction,
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted groups. The caller must bound group size.

    This avoids the per-group call overhead of ``applyInArrow``, which dominates for small groups.
    """

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[group_col].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield batch.slice(0, last_group_start)
            pending = [batch.slice(last_group_start)]
        yield from pending

    partitioned_df = df.repartition(group_col).sortWithinPartitions(
        group_col, *order_by
    )
    return _map_in_arrow(partitioned_df, rebatch_by_group, func, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_parts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position in that segment, given segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchFunction, schema: str
) -> DataFrame:
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once, so it does not need to be installed there."""
    if any(path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files(PACKAGE), PACKAGE):
            archive.writestr(name, source)
    target = Location(spark, create_scratch_folder(spark, "code")) / ARCHIVE
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
