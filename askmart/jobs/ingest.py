"""Jobs that ingest archives and CSV files and quarantine invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from askmart.plans.ingest import (
    recover_quarantined,
    quarantine_malformed,
    write_hashed_copy,
)
from askmart.schemas import QUESTION, QUESTION_TAG
from askmart.sources import csv_lines
from askmart.sources.archives import judge_downloads
from askmart.sources.delivery import from_archives, delivery_from_lines
from askmart.sources.downloads import select_daily_downloads
from askmart.sources.tables import read_table
from askmart.storage.parquet_files import replace_parquet
from askmart.storage.workspace import materialize, resolve_output_location


def ingest_question_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest zipped question files as typed rows with a fingerprint for change detection."""
    delivery = from_archives(read_table(spark, data_dir, "question_archives"), QUESTION)
    return write_hashed_copy(delivery, resolve_output_location(spark, output_dir))


def ingest_tag_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest zipped tag files as fingerprinted rows, keeping literal tags such as NA and null."""
    delivery = from_archives(read_table(spark, data_dir, "tag_archives"), QUESTION_TAG)
    return write_hashed_copy(delivery, resolve_output_location(spark, output_dir))


def ingest_question_csv(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid question CSV lines into typed rows, failing on malformed lines if strict."""
    lines_df = read_table(spark, data_dir, "question_lines")
    return delivery_from_lines(lines_df, QUESTION, strict=strict).rows.drop("file_name")


def ingest_tag_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse valid tag CSV lines into typed rows and quarantine malformed lines."""
    lines_df = read_table(spark, data_dir, "tag_lines")
    valid_df, _ = quarantine_malformed(
        lines_df, QUESTION_TAG, resolve_output_location(spark, output_dir), strict
    )
    return valid_df.drop("file_name")


def quarantine_question_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed question lines with the rejection reason and the invalid column."""
    lines_df = read_table(spark, data_dir, "question_lines")
    _, quarantine_df = quarantine_malformed(
        lines_df, QUESTION, resolve_output_location(spark, output_dir)
    )
    return quarantine_df


def repair_question_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover quarantined question lines that have only formatting errors, such as padding."""
    output_path = resolve_output_location(spark, output_dir)
    quarantine_df = quarantine_question_lines(spark, data_dir, output_path)
    return recover_quarantined(quarantine_df, QUESTION, output_path)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each question file to detect schema drift."""
    return csv_lines.infer_column_types(
        read_table(spark, data_dir, "question_lines"), QUESTION
    )


def validate_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate downloaded payloads and quarantine invalid ones instead of failing the load."""
    is_rejected = col("verdict") != "ok"
    results_df = judge_downloads(read_table(spark, data_dir, "downloads"))
    # Materialize so each payload is decompressed once. Only rejected payloads are copied.
    results_df = materialize(
        results_df.withColumn("payload", when(is_rejected, col("payload")))
    )
    quarantine_path = (
        f"{resolve_output_location(spark, output_dir)}/download_quarantine"
    )
    replace_parquet(
        results_df.where(is_rejected).drop("n_rows", "rows_digest"), quarantine_path
    )
    return results_df.select("download_id", "verdict", "n_rows")


def choose_daily_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest valid download per dataset and day, and flag whether it needs loading."""
    return select_daily_downloads(read_table(spark, data_dir, "downloads"))
