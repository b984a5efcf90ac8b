"""Base class for streaming jobs: output directory, checkpointing and idempotent batch commits."""

import posixpath
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.scratch import scratch_scope
from reeltally.session import apply_defaults
from reeltally.streaming.feeds import FILES_PER_BATCH

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint in one directory.

    Each batch commits to every table with its batch ID as the version, based on the table's state
    before that version. Commits are idempotent: when Spark replays a batch after a restart, the
    batch overwrites its own commits with identical data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self, source: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of new or updated rows."""

    @abstractmethod
    def commit(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self,
        source: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query stops once all
        available data has been processed.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.read(source, files_per_batch)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._commit_in_scope)
        )
        # The query copies the session config on start, so these settings can be unset afterwards.
        applied_keys = apply_defaults(self.spark, STATE_SETTINGS)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def catch_up(self, source: str, files_per_batch: int = FILES_PER_BATCH) -> Self:
        """Process all pending files and block until done."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the job's directory."""
        return posixpath.join(self.folder, name)

    def _commit_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(batch, batch_id)
