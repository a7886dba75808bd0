"""Readers for landed Parquet tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.schemas import LANDED_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple landed tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def current_extract(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the questions and question tags from the latest full extract."""
    return read_tables(spark, data_dir, "questions", "question_tags")


def previous_extract(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the questions and question tags from the previous full extract."""
    return read_tables(spark, data_dir, "questions_prev", "question_tags_prev")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Stream a landed table's files, with a soft limit of ``max_batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
