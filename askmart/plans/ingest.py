"""Ingestion of source data: copies with row hashes, quarantined lines and development samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from askmart.functions.hashing import in_hash_sample
from askmart.model.star import fingerprinted
from askmart.operators.joins import skew_join
from askmart.quality.checks import RowCountCheck
from askmart.schemas import PUBLISHED_SCHEMAS, Dataset
from askmart.session import run_concurrently
from askmart.sources.csv_lines import (
    select_valid_rows,
    parse_lines,
    select_malformed_lines,
)
from askmart.sources.delivery import Delivery
from askmart.storage.csv_files import read_csv, write_csv
from askmart.storage.parquet_files import replace_parquet


def write_hashed_copy(delivery: Delivery, location: str) -> DataFrame:
    """Overwrite and return the delivery's Parquet copy with row hashes, preserving file order."""
    hashed_df = fingerprinted(delivery.rows, delivery.dataset)
    return replace_parquet(hashed_df, f"{location}/{delivery.dataset.hashed_table}")


def check_hashed_csv_copy(delivery: Delivery, location: str) -> RowCountCheck:
    """Write the delivery's CSV copy with row hashes, and count it and the source independently."""
    dataset = delivery.dataset
    output_path = f"{location}/{dataset.hashed_table}"

    def write_and_count() -> int:
        write_csv(
            fingerprinted(delivery.rows.select(*dataset.columns), dataset), output_path
        )
        schema = PUBLISHED_SCHEMAS[dataset.hashed_table]
        return read_csv(delivery.rows.sparkSession, output_path, schema).count()

    return RowCountCheck(
        dataset.name, *run_concurrently(delivery.count_source, write_and_count)
    )


def quarantine_malformed(
    lines: DataFrame, dataset: Dataset, location: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write the malformed lines to a quarantine table; return the typed rows and that table."""
    parsed_df = parse_lines(lines, dataset)
    quarantine_df = replace_parquet(
        select_malformed_lines(parsed_df, dataset),
        f"{location}/{dataset.name}_quarantine",
    )
    return select_valid_rows(parsed_df, dataset, strict), quarantine_df


def recover_quarantined(
    quarantine_df: DataFrame, dataset: Dataset, location: str
) -> DataFrame:
    """Apply safe repairs to quarantined lines and write those that become valid as typed rows.

    Each row keeps its original rejection reason as ``was_rejected_for``. Ambiguous values,
    such as a fraction or an unclear day-month order, are never repaired.
    """
    rejection_reason = concat_ws(" in ", "reason", "column_name")
    lines = quarantine_df.withColumn("was_rejected_for", rejection_reason).drop(
        "reason", "column_name"
    )
    recovered_df = select_valid_rows(parse_lines(lines, dataset, repair=True), dataset)
    return replace_parquet(recovered_df, f"{location}/{dataset.name}_recovered")


def write_sample(
    questions: DataFrame, tag_rows: DataFrame, location: str, sample_one_in: int = 10
) -> list[DataFrame]:
    """Write a deterministic sample of the questions and all their tag rows as a data folder.

    Sampling depends only on the id, so both tables are filtered before the join.
    """
    is_sampled = in_hash_sample(sample_one_in, "id")
    sampled_tags = skew_join(
        tag_rows.where(is_sampled), questions.where(is_sampled), "id", "left_semi"
    )
    return run_concurrently(
        lambda: replace_parquet(
            questions.where(is_sampled), f"{location}/questions.parquet"
        ),
        lambda: replace_parquet(
            sampled_tags.select(tag_rows.columns), f"{location}/question_tags.parquet"
        ),
    )
