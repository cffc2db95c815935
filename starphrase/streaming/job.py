"""Base classes for streaming jobs: query startup, checkpointing and result storage."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starphrase.settings import (
    AQE_ENABLED,
    SHUFFLE_PARTITIONS,
    scoped_settings,
    filter_unset_settings,
)
from starphrase.sources.keyed_table import KeyedTable
from starphrase.workspace import temporary_results

# State is unbounded without a watermark, so store it on disk in RocksDB instead of on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder``, and resumes from there on restart.

    A job consists of a streaming transformation, whose state Spark manages, and a ``foreachBatch`` sink.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        source: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on a streaming DataFrame.

        Args:
            interval: processing-time trigger interval, such as ``"1 minute"``. If omitted, the job processes
                all available input and then stops.
            state_partitions: number of shuffle partitions. It cannot be changed after the first start.
        """
        settings = filter_unset_settings(self.spark, STATE_DEFAULTS)
        if state_partitions:
            settings[SHUFFLE_PARTITIONS] = state_partitions
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with scoped_settings(self.spark, settings):
            writer = (
                self._transform(source)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._run_batch)
            )
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of its last completed batch."""

    def _transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation."""
        return source

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. The same batch may be replayed after a restart."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Fully evaluate the batch to commit its state, even if its output has already been written.
        batch_df.persist().count()
        try:
            # Stateful streaming disables AQE, but the batch code relies on it to handle skew.
            with scoped_settings(
                batch_df.sparkSession, {AQE_ENABLED: self.spark.conf.get(AQE_ENABLED)}
            ), temporary_results():
                self._store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


class TableJob(StreamJob):
    """A streaming job that maintains a keyed table, using the micro-batch ID as the table version."""

    keys: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.keys, bucket_by=self.bucket_by
        )

    def result(self) -> DataFrame:
        return self.table.read()
