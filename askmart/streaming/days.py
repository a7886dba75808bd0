"""Date-partitioned tables that hold streaming state without slowing down as history grows.

Changes are partitioned by event date, so duplicates share a partition however late they arrive.
Each micro-batch reads only the partitions for its dates, and no watermark has to drop late data.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askmart.functions.dates import utc_date
from askmart.session import create_small_dataframe
from askmart.storage.files import Folder
from askmart.streaming.feeds import make_batch_key_filter

DAY_COLUMN = "change_date"


class DayTable:
    """A Parquet table with the given ``schema``, partitioned by ``change_date`` and ``batch_id``.

    Each batch overwrites its own partitions, so replays are idempotent. Append mode would also
    commit leftover task output from a killed run.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = f"{schema}, {DAY_COLUMN} date, batch_id bigint"

    def exists(self) -> bool:
        """Return whether any batch has started writing to the table."""
        return self._folder.has("")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, listing only their partitions, or the whole table by default."""
        partitions = (
            [""] if days is None else [f"{DAY_COLUMN}={day}" for day in sorted(days)]
        )
        locations = [
            self._folder.child(name) for name in partitions if self._folder.has(name)
        ]
        if not locations:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.location
        )
        return reader.parquet(*locations)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partitions. ``df`` must have a ``change_date`` column."""
        batch = df.withColumn("batch_id", lit(batch_id)).hint("rebalance", DAY_COLUMN)
        writer = batch.write.partitionBy(DAY_COLUMN, "batch_id")
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder.location, mode="overwrite")

    def add_first_deliveries(self, changes: DataFrame, batch_id: int) -> set[date]:
        """Write changes deduplicated within and across batches, and return all input dates."""
        changes = changes.withColumn(DAY_COLUMN, utc_date("changed_at"))
        days = {day for (day,) in changes.select(DAY_COLUMN).distinct().collect()}
        existing_ids = (
            self.read(days).where(col("batch_id") != batch_id).select("change_id")
        )
        duplicate_ids = make_batch_key_filter(changes, "change_id")(existing_ids)
        self.write(
            changes.distinct().join(duplicate_ids, "change_id", "left_anti"), batch_id
        )
        return days


def expand_days(days: Collection[date], days_before: int, days_after: int) -> set[date]:
    """Expand each date to include the preceding ``days_before`` and next ``days_after`` days."""
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-days_before, days_after + 1)
    }
