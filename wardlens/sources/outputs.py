"""Write job results to an output folder."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import run_concurrently
from wardlens.sources.csv_files import csv_writer
from wardlens.storage.files import SUCCESS_MARKER_OPTIONS, Location, join_path
from wardlens.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)


class OutputFolder:
    """An output folder with one subfolder per result. Reruns overwrite only those subfolders.

    If no path is given, results go to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: Location | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark, "output")

    def write_csv(self, decimals: int | None = None, **results: DataFrame) -> None:
        """Write the results concurrently, each as `<name>.csv` with a header."""
        writes = (
            partial(self._write_csv, name, df, decimals) for name, df in results.items()
        )
        run_concurrently(self.spark, writes)

    def table_path(self, name: str) -> str:
        """Return the path that `write_table` uses for a result."""
        return join_path(self.path, f"{name}.parquet")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result losslessly as `<name>.parquet` and read it back."""
        path = self.table_path(name)
        df.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(
        self, name: str, df: DataFrame, decimals: int | None = None
    ) -> DataFrame:
        """Compute a result once, write it as Parquet and CSV, and return it at full precision."""
        stored_df = self.write_table(name, df)
        self._write_csv(name, stored_df, decimals)
        return stored_df

    def _write_csv(self, name: str, df: DataFrame, decimals: int | None) -> None:
        path = join_path(self.path, f"{name}.csv")
        csv_writer(df, decimals).options(**SUCCESS_MARKER_OPTIONS).mode(
            "overwrite"
        ).save(path)
        log.info("Wrote %s", path)
