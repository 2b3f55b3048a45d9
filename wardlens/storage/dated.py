"""Date-partitioned Parquet tables where each write replaces only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, unix_date

from wardlens.session import create_small_dataframe
from wardlens.storage.files import Location, join_path, list_names
from wardlens.storage.versioned import Version, VersionLog

DAY_NUMBER_COLUMN = "day_number"


class DateVersionedTable:
    """A versioned, single-writer table where each write replaces whole date partitions.

    Each date is read from the latest committed version that contains it, so no merge-on-read or
    compaction is needed. Dates are passed as days since the Unix epoch, which can represent even a
    mistyped year. The partition count is bounded by the number of calendar dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: str,
        date_column: str = "chartdate",
    ):
        self.spark = spark
        self.schema = schema
        self.date = date_column
        self._versions = VersionLog(spark, path)
        self._newest: Version | None = None
        self._folder_of: dict[int, str] = {}
        self._superseded: list[str] = []
        for version in reversed(list(self._versions.finished())):
            self._take_in(version)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest is not None

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is the latest commit, e.g. when a restart replays it."""
        return self.exists() and self._newest.batch_id == batch_id

    def dates_of(self, df: DataFrame) -> list[int]:
        """Return the distinct non-null partition dates in `df`."""
        days = df.select(unix_date(self.date)).dropna().distinct()
        return [day for (day,) in days.collect()]

    def read(self, dates: Iterable[int] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing or opening other partitions."""
        selected_dates = (
            self._folder_of.keys()
            if dates is None
            else self._folder_of.keys() & set(dates)
        )
        if not selected_dates:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *map(self._folder_of.get, selected_dates)
        )
        return df.filter(isnotnull(self.date))

    def replace(
        self, df: DataFrame, dates: Collection[int], batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions for `dates` and for any other dates present in `df`."""
        # A placeholder row per date creates its partition folder even if all its rows were deleted.
        placeholders = create_small_dataframe(
            self.spark, zip(dates), f"{DAY_NUMBER_COLUMN} int"
        )
        output_df = df.withColumn(DAY_NUMBER_COLUMN, unix_date(self.date)).unionByName(
            placeholders, True
        )
        self._take_in(
            self._versions.add(
                output_df.hint("rebalance", DAY_NUMBER_COLUMN),
                "changes",
                batch_id,
                [DAY_NUMBER_COLUMN],
            )
        )

    def put(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the partitions for the dates present in `df`, without a shuffle.

        Each task writes one file per date, so `df` should already be partitioned by date.
        """
        output_df = df.withColumn(DAY_NUMBER_COLUMN, unix_date(self.date))
        self._take_in(
            self._versions.add(output_df, "changes", batch_id, [DAY_NUMBER_COLUMN])
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.replace(df, self._folder_of)

    def release_superseded(self) -> list[str]:
        """Delete superseded folders written by this instance and return those from earlier runs."""
        self._superseded = self._versions.release(self._superseded)
        return self._superseded

    def _take_in(self, version: Version) -> None:
        self._newest = version
        for name in list_names(self.spark, version.path):
            if name.startswith(f"{DAY_NUMBER_COLUMN}="):
                day = int(name.removeprefix(f"{DAY_NUMBER_COLUMN}="))
                if day in self._folder_of:
                    self._superseded.append(self._folder_of[day])
                self._folder_of[day] = join_path(version.path, name)
