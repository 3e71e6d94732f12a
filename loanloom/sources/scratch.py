"""Materialize or cache intermediate results for reuse."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchFolder:
    """A temporary folder in the shared checkpoint directory, deleted on application exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = Location(spark, _get_shared_folder(spark)).make_temporary_folder(
            purpose
        )
        self.path = self._folder.path

    def materialize(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` to a Parquet table in this folder and read it back."""
        rows.write.parquet(f"{self.path}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{self.path}/{name}")

    def free(self) -> None:
        """Delete the folder immediately. Its tables can no longer be read."""
        self._folder.remove()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a ``ScratchFolder`` and return its path."""
    return ScratchFolder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer an accurate size.
    """
    return ScratchFolder(rows.sparkSession, purpose).materialize(rows, "rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="loanloom-")
