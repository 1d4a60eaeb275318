"""Shared streaming job logic: checkpointing, triggers and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.schemas import FEED_SCHEMA
from tillbook.sources.filesystem import Location


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream staged orders from a Parquet file, or from a directory as new files arrive."""
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"order feed does not exist: {path}")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source.stream_pattern)


class StreamJob(ABC):
    """Base class for streaming jobs with a checkpoint and tables in one folder on shared storage.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID, so
    ``store`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return writer.foreachBatch(self.store).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
