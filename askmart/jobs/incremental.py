"""Change detection and incremental load jobs.

Jobs that update stored tables first create any that are missing from ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.model import changes, history, star
from askmart.plans import erasure, months
from askmart.plans.incremental import (
    StarLoad,
    questions_with_last_action,
    classify_tag_changes,
)
from askmart.reports import owners
from askmart.schemas import (
    DIM_TAG,
    FACT_QUESTION,
    FACT_QUESTION_TAG,
    QUESTION,
    STAR_TABLES,
)
from askmart.session import map_concurrently
from askmart.sources.tables import (
    current_extract,
    previous_extract,
    read_table,
    read_tables,
)
from askmart.storage.files import Folder
from askmart.storage.parquet_files import replace_parquet
from askmart.storage.workspace import resolve_output_location
from askmart.streaming import sessions


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the current extract into the stored star schema, writing only the changes."""
    return _load_current(spark, data_dir, output_dir, *STAR_TABLES).report()


def merge_fact_question(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete stored questions to match the current extract."""
    store = _load_current(spark, data_dir, output_dir, FACT_QUESTION).store
    return questions_with_last_action(store)


def extend_dim_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new tags from the current extract to the dimension, preserving existing keys."""
    store = _load_current(spark, data_dir, output_dir, DIM_TAG).store
    return classify_tag_changes(store, read_table(spark, data_dir, "question_tags"))


def merge_fact_question_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge tag changes into the bridge table, matching duplicate counts and keeping tag keys."""
    store = _load_current(spark, data_dir, output_dir, FACT_QUESTION_TAG).store
    return store.read(FACT_QUESTION_TAG).drop("hash_key")


def rewrite_changed_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the question fact table, overwriting only the month partitions that changed."""
    root = Folder(spark, resolve_output_location(spark, output_dir))
    previous_df, current_df = (
        star.fact_question(star.fingerprinted(questions_df, QUESTION))
        for questions_df in read_tables(spark, data_dir, "questions_prev", "questions")
    )
    if not root.has(FACT_QUESTION):
        months.write_month_partitions(previous_df, root.child(FACT_QUESTION))
    return months.refresh_month_partitions(current_df, root.child(FACT_QUESTION))


def detect_question_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions inserted, updated or deleted since the previous extract."""
    return changes.diff_questions(
        *read_tables(spark, data_dir, "questions_prev", "questions")
    )


def detect_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tag assignments whose row count differs from the previous extract."""
    return changes.diff_tags(
        *read_tables(spark, data_dir, "question_tags_prev", "question_tags")
    )


def tag_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tag keys a full rebuild would change and how many loaded rows reference them."""
    extracts = read_tables(spark, data_dir, "question_tags_prev", "question_tags")
    return changes.tag_key_drift(*extracts)


def question_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every question version in the feed with its validity interval (SCD Type 2)."""
    history_df = history.build_question_history(
        read_table(spark, data_dir, "question_feed")
    )
    return replace_parquet(
        history_df, f"{resolve_output_location(spark, output_dir)}/questionHistory"
    )


def question_state_at_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each question's state as of the time a tag was added."""
    tables = read_tables(spark, data_dir, "tag_feed", "question_feed", "questions")
    return history.get_state_at_tagging(*tables)


def daily_status_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an end-of-day snapshot of forum totals by status for each day of the feed."""
    snapshots_df = history.build_daily_snapshots(
        *read_tables(spark, data_dir, "questions", "question_feed")
    )
    return replace_parquet(
        snapshots_df, f"{resolve_output_location(spark, output_dir)}/dailyStatus"
    )


def erase_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply owner erasure requests to the stored fact, history and owner report tables."""
    questions_df, tags_df = current_extract(spark, data_dir)
    feed_df, requests_df = read_tables(
        spark, data_dir, "question_feed", "erasure_requests"
    )
    builders = {
        FACT_QUESTION: lambda: star.fact_question(
            star.fingerprinted(questions_df, QUESTION)
        ),
        erasure.QUESTION_HISTORY: lambda: history.build_question_history(feed_df),
        erasure.OWNER_SUMMARY: lambda: owners.activity_summary(questions_df, tags_df),
        erasure.OWNER_SESSIONS: lambda: sessions.owner_sessions(questions_df),
    }
    owner_tables = erasure.OwnerTables(
        spark, f"{resolve_output_location(spark, output_dir)}/owners"
    )
    missing_tables = [table for table in builders if not owner_tables.has(table)]
    map_concurrently(
        lambda table: owner_tables.create(table, builders[table]()), missing_tables
    )
    owner_tables.erase(requests_df)
    return owner_tables.rows_per_owner()


def _load_current(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> StarLoad:
    """Initialize missing tables from the previous extract, then commit the current extract."""
    star_path = f"{resolve_output_location(spark, output_dir)}/star"
    initial_load = StarLoad(spark, star_path)
    missing_tables = [table for table in tables if not initial_load.store.has(table)]
    if missing_tables:
        initial_load.apply(
            *previous_extract(spark, data_dir), tables=missing_tables
        ).commit()
    load = StarLoad(spark, star_path).apply(
        *current_extract(spark, data_dir), tables=tables
    )
    load.commit()
    return load
