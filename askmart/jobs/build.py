"""Jobs that build and export individual star schema tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from askmart.functions.text import PANDAS_NULL_TOKENS
from askmart.model import star
from askmart.plans import months
from askmart.plans.ingest import write_sample
from askmart.quality.checks import check_unique, require_checks_passed
from askmart.schemas import (
    DIM_DATE,
    DIM_TAG,
    FACT_QUESTION,
    FACT_QUESTION_TAG,
    LANDED_SCHEMAS,
    QUESTION,
    QUESTION_TAG,
)
from askmart.sources.tables import current_extract, read_table
from askmart.storage.csv_files import read_csv, write_csv
from askmart.storage.parquet_files import replace_parquet
from askmart.storage.workspace import materialize, resolve_output_location


def build_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension sorted by date, failing on duplicate dates."""
    dim_date_df = materialize(star.dim_date(read_table(spark, data_dir, "questions")))
    require_checks_passed([check_unique(DIM_DATE, dim_date_df, "date")])
    output_path = resolve_output_location(spark, output_dir)
    return replace_parquet(dim_date_df.orderBy("date"), f"{output_path}/{DIM_DATE}")


def build_dim_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tag dimension with surrogate keys in first-seen order, failing on duplicates."""
    dim_tag_df = star.dim_tag(read_table(spark, data_dir, "question_tags"))
    require_checks_passed([check_unique(DIM_TAG, dim_tag_df, "tag")])
    return replace_parquet(
        dim_tag_df, f"{resolve_output_location(spark, output_dir)}/{DIM_TAG}"
    )


def build_fact_question(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the question fact table with timestamps, dates, status and row fingerprints."""
    hashed_df = star.fingerprinted(read_table(spark, data_dir, "questions"), QUESTION)
    output_path = resolve_output_location(spark, output_dir)
    return replace_parquet(
        star.fact_question(hashed_df), f"{output_path}/{FACT_QUESTION}"
    )


def build_fact_question_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the question-tag bridge table, replacing tag names with surrogate keys."""
    hashed_df = star.fingerprinted(
        read_table(spark, data_dir, "question_tags"), QUESTION_TAG
    )
    bridge_df = star.fact_question_tag(hashed_df, star.dim_tag(hashed_df))
    return replace_parquet(
        bridge_df, f"{resolve_output_location(spark, output_dir)}/{FACT_QUESTION_TAG}"
    )


def dim_tag_with_null_tokens(
    spark: SparkSession, data_dir: str, null_tokens: Sequence[str] = PANDAS_NULL_TOKENS
) -> DataFrame:
    """Assign surrogate keys to tags, treating tokens such as NA and null as missing values."""
    tags_df = star.with_null_tags(
        read_table(spark, data_dir, "question_tags"), null_tokens
    )
    return star.assign_tag_keys(star.tag_members(tags_df))


def export_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tag rows to CSV and read them back as a downstream consumer would."""
    table_path = f"{resolve_output_location(spark, output_dir)}/question_tags"
    write_csv(read_table(spark, data_dir, "question_tags"), table_path)
    return read_csv(
        spark, table_path, LANDED_SCHEMAS["question_tags"], keep_empty_text=False
    )


def export_fact_parquet_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the question fact partitioned by month and return control totals from the files."""
    table_path = f"{resolve_output_location(spark, output_dir)}/{FACT_QUESTION}"
    hashed_df = star.fingerprinted(read_table(spark, data_dir, "questions"), QUESTION)
    months.write_month_partitions(star.fact_question(hashed_df), table_path)
    return months.month_control_totals(months.read_month_partitions(spark, table_path))


def consistent_development_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of questions with all their tag rows, for development."""
    output_path = resolve_output_location(spark, output_dir)
    questions_df, tags_df = write_sample(*current_extract(spark, data_dir), output_path)
    return questions_df.join(tags_df.groupBy("id").count(), "id", "left").select(
        "id", "creation_date", "score", zeroifnull("count").alias("n_tag_rows")
    )
