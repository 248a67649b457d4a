"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.schemas import Schema
from reelmart.sources.keyed_table import KeyedTable
from reelmart.sources.raw_tables import stream_raw_table
from reelmart.sources.scratch import checkpoint, checkpoint_scope

# The streams accept arbitrarily late data, so the state store must be able to spill to disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streams one raw table, storing its output tables and checkpoints under ``folder``.

    Each micro-batch produces one version of those tables, computed from earlier versions. Commits
    are idempotent: no rows are lost or duplicated when Spark replays a batch after a restart.

    No job sets a watermark, so late rows are never dropped and the result is independent of arrival
    order and batch boundaries. Streaming state therefore grows with the number of keys, and is
    stored in RocksDB unless the session configures another state store.
    """

    raw_table: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the raw rows."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of prepared rows as ``version`` of the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current version of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the config can be restored immediately.
        conf = stream_df.sparkSession.conf
        missing_keys = _STATE_SETTINGS.keys() - conf.getAll.keys()
        try:
            for key in missing_keys:
                conf.set(key, _STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all new Parquet files in ``input_dir``, then stop."""
        stream_df = stream_raw_table(
            self.spark, input_dir, self.raw_table, files_per_batch
        )
        self.start(stream_df).awaitTermination()

    def backfill(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Stage and process historical batches one at a time, then return the result."""
        input_dir = f"{self.folder}/inbox"
        for batch_df in batches:
            batch_df.write.parquet(input_dir, "append")
            self.catch_up(input_dir)
        return self.result()

    def _table(self, name: str, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state only when a batch is fully materialized. The checkpoint does
        # that once, whether the job then reads the batch repeatedly or skips it as already written.
        with checkpoint_scope(self.spark):
            self.commit(checkpoint(batch_df), batch_id + 1)
