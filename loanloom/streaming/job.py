"""Base classes that manage a streaming job's output folder, checkpoint and trigger."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.session import settings

# Deduplication state never expires, so store it on disk rather than on the heap.
# Session configuration overrides these defaults.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under ``folder``.

    To restart it, construct it with the same folder and start it on the same source.
    ``lookup_dfs`` are lookup tables used by every batch; they stay cached while the job runs.
    """

    def __init__(self, spark: SparkSession, folder: str, *lookup_dfs: DataFrame):
        self.spark = spark
        self.folder = folder
        self._lookups = lookup_dfs

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        for lookup_df in self._lookups:
            lookup_df.persist()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        state_store_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in ROCKSDB_STATE_STORE_CONF.items()
        }
        with settings(self.spark, state_store_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        try:
            self.start(stream_df).awaitTermination()
        finally:
            for lookup_df in self._lookups:
                lookup_df.unpersist()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class MicroBatchJob(StreamJob):
    """A job that commits each micro-batch to ``BatchTable``s under the batch's name.

    On restart, Spark replays the unfinished batch with the same id and rows. Tables that already
    committed it skip it and the others apply it, giving exactly-once semantics.
    """

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply_batch(f"batch-{batch_id}", batch_df)
        )

    @abstractmethod
    def apply_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""
