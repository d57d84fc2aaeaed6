"""Base class and helpers for running streaming jobs and replaying a recorded feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.preset import FEED_SCHEMA
from skyledger.sources.stored_table import UNPARTITIONED, StoredTable
from skyledger.workspace import new_folder, scratch_scope

# A moved file keeps its modification time, and by default Spark ignores files over a week old.
UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under `output`.

    After a failure Spark retries the last micro-batch with the same ID (`step`), so `apply` must be
    idempotent even after a partial run. Scratch tables that it creates are scoped to that call.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.checkpoint = f"{output}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process new input every `interval`; if unset, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def table(self, name: str, partition_by: str = UNPARTITIONED) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}", partition_by)

    def _apply_and_tidy(self, batch_df: DataFrame, step: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, step)


def watch_feed(
    spark: SparkSession, folder: str, max_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read the feed as a stream of Parquet files, limited to `max_bytes` per micro-batch."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    return reader.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(folder)


def replay(job: StreamJob, increments: Iterable[DataFrame]) -> DataFrame:
    """Replay a recorded feed in increments, restarting the job from its checkpoint for each."""
    folder = new_folder(job.spark, "feed")
    for increment in increments:
        increment.write.mode("append").parquet(folder)
        job.start(watch_feed(job.spark, folder)).awaitTermination()
    return job.result()
