"""Streaming queries over tag rows: per-tag counts, the tag dimension and trending tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    timestamp_seconds,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from askmart.functions.dates import SECONDS_PER_DAY
from askmart.functions.lifecycle import OPEN, derive_status
from askmart.model import star
from askmart.model.history import CHANGE_ORDER
from askmart.operators.joins import skew_join, null_safe_join
from askmart.operators.ranking import top_k_per_group
from askmart.operators.rows import union_all
from askmart.schemas import DIM_TAG, FACT_QUESTION_TAG, PUBLISHED_SCHEMAS, QUESTION_TAG
from askmart.storage.store import TableStore
from askmart.streaming.days import DAY_COLUMN, DayTable, expand_days
from askmart.streaming.feeds import min_timestamp_literal, make_batch_key_filter
from askmart.streaming.runner import start_table_maintenance, open_stream_store

QUESTIONS_PER_TAG = "questionsPerTag"
TRENDING_TAGS = "trendingTags"
TREND_DAYS = 7


def start_questions_per_tag(
    tag_rows: DataFrame,
    questions: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``questionsPerTag``: question, open and orphan row counts per tag."""
    count_columns = ["n_questions", "n_open", "n_orphans"]
    statuses = questions.select(
        "id", (derive_status() == OPEN).cast("int").alias("n_open")
    )

    def create_tables(store: TableStore) -> None:
        schema = "tag string, n_questions bigint, n_open bigint, n_orphans bigint"
        store.create(QUESTIONS_PER_TAG, schema)

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        # Count every row as an orphan, then subtract the rows that match a question.
        orphan_deltas = batch.selectExpr("tag", "1 AS n_orphans")
        matched_deltas = skew_join(
            batch, make_batch_key_filter(batch, "id")(statuses), "id"
        ).selectExpr("tag", "1 AS n_questions", "n_open", "-1 AS n_orphans")
        existing_counts = store.read(
            QUESTIONS_PER_TAG, only=make_batch_key_filter(batch, "tag")
        )
        by_tag = union_all([existing_counts, orphan_deltas, matched_deltas]).groupBy(
            "tag"
        )
        sums = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
        store.merge(QUESTIONS_PER_TAG, by_tag.agg(*sums), ["tag"])

    return start_table_maintenance(
        tag_rows, location, apply_batch, create_tables, interval
    )


def start_tag_dimension(
    tag_feed: DataFrame, tag_rows: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Seed ``dimTag`` from ``tag_rows``, then append the feed's new tags and deduplicated changes.

    New surrogate keys and the ``factQuestionTag`` rows that use them are committed atomically.
    """

    def create_tables(store: TableStore) -> None:
        store.notes["n_initial_tags"] = store.replace(DIM_TAG, star.dim_tag(tag_rows))
        schema = f"{PUBLISHED_SCHEMAS[FACT_QUESTION_TAG]}, changed_at timestamp, change_id bigint"
        store.create(FACT_QUESTION_TAG, schema)

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        tag_filter = make_batch_key_filter(batch, "tag")
        members = star.tag_members(batch, ["change_id"])
        new_tags = null_safe_join(
            members, store.read(DIM_TAG, tag_filter), ["tag"], "left_anti"
        )
        # Surrogate keys are contiguous from 0, so the next key equals the row count.
        store.append(
            DIM_TAG,
            star.assign_tag_keys(new_tags, store.read(DIM_TAG).count()).drop("n_rows"),
        )
        existing_facts = store.read(
            FACT_QUESTION_TAG, only=make_batch_key_filter(batch, "change_id")
        )
        existing_facts = existing_facts.where(
            col("changed_at") >= min_timestamp_literal(batch, "changed_at")
        )
        new_changes = batch.distinct().join(existing_facts, "change_id", "left_anti")
        hashed_changes = star.fingerprinted(new_changes, QUESTION_TAG)
        new_facts = star.fact_question_tag(
            hashed_changes, store.read(DIM_TAG, tag_filter), *CHANGE_ORDER
        )
        store.append(FACT_QUESTION_TAG, new_facts)

    return start_table_maintenance(
        tag_feed, location, apply_batch, create_tables, interval
    )


def read_tag_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Return each tag with its key, its initial key (if any) and its appended bridge row count."""
    store = open_stream_store(spark, location)
    added_counts = store.read(FACT_QUESTION_TAG).groupBy("tag_id").count()
    initial_tag_id = when(col("tag_id") < store.notes["n_initial_tags"], col("tag_id"))
    return (
        store.read(DIM_TAG)
        .join(added_counts, "tag_id", "left")
        .select(
            "tag",
            "tag_id",
            initial_tag_id.alias("initial_tag_id"),
            zeroifnull("count").alias("n_added"),
        )
    )


def start_trending_tags(
    tag_feed: DataFrame, location: str, interval: str | None = None, k: int = 10
) -> StreamingQuery:
    """Incrementally update ``trendingTags``: the ``k`` most added tags per sliding 7-day window.

    Changes and daily counts are partitioned by day. Counts only increase, so a window's new top k
    can only come from its previous top k and the batch's tags. Other tags are not re-aggregated.
    """
    spark = tag_feed.sparkSession
    max_day_offset = TREND_DAYS - 1
    schema = "change_id bigint, changed_at timestamp, tag string"
    changes_table = DayTable(spark, f"{location}/changes", schema)
    daily_table = DayTable(spark, f"{location}/daily", "tag string, n_added bigint")

    def create_tables(store: TableStore) -> None:
        schema = "window_start timestamp, tag_rank int, tag string, n_added bigint"
        store.create(TRENDING_TAGS, schema)

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        batch_id = store.notes["batch_id"]
        days = changes_table.add_first_deliveries(batch, batch_id)
        by_day_and_tag = (
            changes_table.read(days)
            .where(col("batch_id") == batch_id)
            .groupBy(DAY_COLUMN, "tag")
        )
        daily_table.write(by_day_and_tag.agg(count("*").alias("n_added")), batch_id)
        counts = make_batch_key_filter(batch, "tag")(
            daily_table.read(expand_days(days, max_day_offset, max_day_offset))
        )

        previous_top_k = store.read(TRENDING_TAGS)
        candidates = (
            union_all(
                [
                    previous_top_k,
                    _window_totals(counts, expand_days(days, max_day_offset, 0)),
                ]
            )
            .groupBy("window_start", "tag")
            .agg(F.max("n_added").alias("n_added"))
        )
        order_by = [desc("n_added"), "tag"]
        ranked = top_k_per_group(candidates, ["window_start"], order_by, k, "tag_rank")
        store.replace(TRENDING_TAGS, ranked.select(previous_top_k.columns))

    non_null_tags = tag_feed.where(isnotnull("tag")).select(
        "change_id", "changed_at", "tag"
    )
    return start_table_maintenance(
        non_null_tags, location, apply_batch, create_tables, interval
    )


def _window_totals(daily_counts: DataFrame, start_dates: set[date]) -> DataFrame:
    """Sum each tag's daily counts over the windows that begin on ``start_dates``."""
    candidate_starts = array(
        *[date_sub(DAY_COLUMN, offset) for offset in range(TREND_DAYS)]
    )
    window_start = timestamp_seconds(
        unix_date("first_day").cast("bigint") * SECONDS_PER_DAY
    )
    return (
        daily_counts.withColumn("first_day", explode(candidate_starts))
        .where(col("first_day").isin(sorted(start_dates)))
        .groupBy(window_start.alias("window_start"), "tag")
        .agg(F.sum("n_added").alias("n_added"))
    )
