"""Helpers for reading file streams and running resumable, checkpointed streaming queries."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.storage.files import Location

# By default, Spark skips input files that are more than a week older than the newest one.
MAX_FILE_AGE = "36500d"

# Shuffle partitions per input split of a batch. Spark caps the split size, so this caps task size.
PARTITIONS_PER_SPLIT = 4
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class MicroBatchProcessor(Protocol):
    """Interface for updating stored results from a stream, one micro-batch at a time."""

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping replays of an already committed batch."""

    def read(self) -> DataFrame:
        """Return the results as of the last committed batch."""

    def release_superseded(self) -> list[str]:
        """Delete the superseded versions written by this run."""


def read_file_stream(
    spark: SparkSession, path: Location, table: str, batch_bytes: int
) -> DataFrame:
    """Stream a table's Parquet files from a directory, oldest first, in size-limited batches."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table].ddl)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes,
            maxFileAge=MAX_FILE_AGE,
        )
        .parquet(str(path))
    )


def run_stream(
    writer: DataStreamWriter, checkpoint: Location, interval: str | None = None
) -> None:
    """Process the available data and return, or keep running at an `interval` like '1 minute'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_stream(
    stream_df: DataFrame,
    processor: MicroBatchProcessor,
    checkpoint: Location,
    interval: str | None = None,
) -> DataFrame:
    """Run a stream through a micro-batch processor and return its results.

    Superseded versions are deleted when the next batch starts, which gives readers time to finish.
    The shuffle partition count scales with batch size and is set on the stream's cloned session.
    """
    min_partitions = int(stream_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_partitions = PARTITIONS_PER_SPLIT * batch_df.rdd.getNumPartitions()
        batch_df.sparkSession.conf.set(
            SHUFFLE_PARTITIONS_SETTING, max(min_partitions, n_partitions)
        )
        processor.release_superseded()
        processor.add_batch(batch_df, batch_id)

    run_stream(stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval)
    return processor.read()
