"""Start streaming queries with exactly-once processing across restarts.

Each stream stores its checkpoint and tables under one ``location``. Without an ``interval`` it
processes the available data and stops; with one, such as ``"5 minutes"``, it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askmart.session import get_shuffle_partitions
from askmart.storage.files import Folder
from askmart.storage.store import TableStore
from askmart.storage.workspace import short_lived_scratch

_PARTITIONS = "spark.sql.shuffle.partitions"


def open_stream_store(spark: SparkSession, location: str) -> TableStore:
    """Open the table store of the stream at ``location``, as of its last committed batch."""
    return TableStore(spark, f"{location}/tables")


def require_checkpoint(spark: SparkSession, location: str) -> None:
    """Raise if the checkpoint is missing: batch IDs would restart at 0 and look like replays."""
    if not Folder(spark, location).has("checkpoint"):
        raise RuntimeError(
            f"the stream at {location} has tables but has lost its checkpoint"
        )


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start a configured writer with its checkpoint under ``location``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{location}/checkpoint").trigger(
        **trigger
    )
    if spark.conf.get(_PARTITIONS, None) is not None:
        return writer.start()
    spark.conf.set(_PARTITIONS, get_shuffle_partitions(spark))
    try:
        return writer.start()
    finally:
        # Safe to unset: the query copies the setting when it starts.
        spark.conf.unset(_PARTITIONS)


def start_table_maintenance(
    stream: DataFrame,
    location: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    create_tables: Callable[[TableStore], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Create the tables on the first start, then apply each micro-batch to them exactly once.

    A batch's writes and its ID are committed atomically, so replayed batches can be skipped.
    ``apply_batch`` can read the ID from ``store.notes["batch_id"]``.
    """
    spark = stream.sparkSession
    initial_store = open_stream_store(spark, location)
    if not initial_store.n_commits:
        create_tables(initial_store)
        initial_store.commit(batch_id=-1)
    elif initial_store.notes["batch_id"] >= 0:
        require_checkpoint(spark, location)

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = open_stream_store(spark, location)
        if batch_id <= store.notes["batch_id"]:
            return
        store.notes["batch_id"] = batch_id
        with short_lived_scratch(spark):
            apply_batch(store, batch)
            store.commit()

    writer = stream.writeStream.foreachBatch(apply_batch_once)
    return start_stream(spark, writer, location, interval)
