"""Streaming ingestion that lands valid readings and quarantines the rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from wardlens.operators.concepts import Converters, validate_events
from wardlens.storage.files import Location

LANDED, QUARANTINE = "landed", "quarantine"

COLUMNS = (
    "row_id bigint, hadm_id bigint, concept string, charttime timestamp_ntz, chartdate date,"
    " value double, raw_value string, status string, area string"
)


class LandingZone:
    """Stores valid readings and quarantined rows as two partitions of one file sink.

    A single commit covers both, so each row is written exactly once, even across restarts.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path)

    def writer(
        self,
        events: DataFrame,
        dictionary: DataFrame,
        converters: Converters | None = None,
    ) -> DataStreamWriter:
        """Return a stream writer that converts chart events and routes each to its partition."""
        is_valid = col("status") == LANDED
        routed = validate_events(events, dictionary, converters).withColumns(
            {
                "raw_value": when(~is_valid, col("raw_value")),
                "area": when(is_valid, LANDED).otherwise(QUARANTINE),
            }
        )
        return (
            routed.writeStream.format("parquet")
            .partitionBy("area")
            .option("path", self.path)
        )

    def readings(self) -> DataFrame:
        """Return the valid readings ingested so far."""
        return (
            self._rows()
            .filter(col("area") == LANDED)
            .drop("raw_value", "status", "area")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, with their `raw_value` and rejection reason in `status`."""
        return self._rows().filter(col("area") == QUARANTINE).drop("value", "area")

    def summary(self) -> DataFrame:
        """Return the row count, row ID range and valid value range per concept and status."""
        landed_value = when(col("area") == LANDED, col("value"))
        groups = self._rows().groupBy("concept", "status")
        return groups.agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.min(landed_value).alias("min_value"),
            F.max(landed_value).alias("max_value"),
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(COLUMNS).parquet(self.path)
