"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelspark.session import checkpoint, default_settings, configure_session
from panelspark.sources.folders import Folder

# State grows with the data, so keep it off-heap in RocksDB and upload only each batch's changelog.
_STATE_STORE_CONFS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that writes each micro-batch as the next version of its stored tables.

    Spark retries an uncommitted batch with the same batch ID, and stored tables skip versions that
    already exist. This gives exactly-once semantics no matter when the job is interrupted.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = configure_session(folder.spark)

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the streaming query, resuming from the folder's checkpoint if there is one.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default the job stops once it has caught up.
        """
        self.initialize()
        writer = (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.folder.path_of("progress"))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._on_batch)
        )
        with default_settings(self.spark, _STATE_STORE_CONFS):
            return writer.start()

    def initialize(self) -> None:
        """Write the initial contents of the tables as version 0, unless that version already exists."""

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch as ``version``, starting at 1. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the batches processed so far."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id + 1)


class StatefulJob(StreamJob):
    """A job whose ``updates`` stream is stateful, so ``apply`` receives only new or changed rows."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is updated as the batch is consumed, so materialize it in full even if ``apply`` is a no-op.
        super()._on_batch(checkpoint(batch_df), batch_id)
