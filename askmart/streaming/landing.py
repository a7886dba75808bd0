"""Stream raw archives into the hashed table and the change feed into date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from askmart.functions.dates import missed_daily_run
from askmart.model.star import fingerprinted
from askmart.operators.rows import union_all
from askmart.schemas import LANDED_SCHEMAS, PUBLISHED_SCHEMAS, Dataset
from askmart.session import map_concurrently
from askmart.sources.archives import read_archives
from askmart.streaming.days import DayTable
from askmart.streaming.runner import require_checkpoint, start_stream

# Maps each destination table to whether it receives changes that missed their daily run.
_DESTINATIONS = {"on_time": False, "late": True}


def start_archive_ingest(
    archives: DataFrame, dataset: Dataset, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append typed, hashed rows from each incoming archive. An invalid archive fails the query."""
    hashed_df = fingerprinted(read_archives(archives, dataset), dataset)
    writer = hashed_df.writeStream.format("parquet").option(
        "path", f"{location}/{dataset.hashed_table}"
    )
    return start_stream(archives.sparkSession, writer, location, interval)


def read_ingested(spark: SparkSession, dataset: Dataset, location: str) -> DataFrame:
    """Read the rows from all batches committed by ``start_archive_ingest``."""
    schema = (
        f"archive_path string, row_no bigint, {PUBLISHED_SCHEMAS[dataset.hashed_table]}"
    )
    return spark.read.schema(schema).parquet(f"{location}/{dataset.hashed_table}")


def archive_totals(ingested_questions: DataFrame) -> DataFrame:
    """Compute control totals for the questions ingested from each archive."""
    return ingested_questions.groupBy("archive_path").agg(
        count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("creation_date").alias("last_created"),
        count("closed_date").alias("n_closed"),
        F.sum("score").alias("total_score"),
    )


def start_feed_landing(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Write deduplicated changes to the date-partitioned ``on_time`` or ``late`` table."""
    spark = feed.sparkSession
    tables = _open_destination_tables(spark, location)
    if any(table.exists() for table in tables.values()):
        require_checkpoint(spark, location)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write_destination(name: str) -> None:
            matches_destination = (
                missed_daily_run("changed_at", "arrived_at") == _DESTINATIONS[name]
            )
            tables[name].add_first_deliveries(
                batch.where(matches_destination), batch_id
            )

        map_concurrently(write_destination, tables)

    return start_stream(
        spark, feed.writeStream.foreachBatch(write_batch), location, interval
    )


def read_landed_feed(spark: SparkSession, location: str) -> DataFrame:
    """Union the on-time and late changes, adding a ``destination`` column."""
    return union_all(
        table.read().withColumn("destination", lit(name))
        for name, table in _open_destination_tables(spark, location).items()
    )


def _open_destination_tables(spark: SparkSession, location: str) -> dict[str, DayTable]:
    schema = LANDED_SCHEMAS["question_feed"]
    return {
        name: DayTable(spark, f"{location}/{name}", schema) for name in _DESTINATIONS
    }
