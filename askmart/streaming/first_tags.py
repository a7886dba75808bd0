"""Join the question and tag streams to find tags added within an hour of question creation.

Spark's stream-stream join would either drop late rows or keep unbounded state. Instead, both sides
are stored in date-partitioned tables, and each micro-batch joins only the partitions it can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode
from pyspark.sql.streaming import StreamingQuery

from askmart.functions.dates import SECONDS_PER_HOUR, time_bucket
from askmart.operators.joins import salted_join
from askmart.operators.rows import union_all
from askmart.operators.skew import find_hot_keys
from askmart.session import run_concurrently
from askmart.streaming.days import DAY_COLUMN, DayTable, expand_days
from askmart.streaming.feeds import make_batch_key_filter
from askmart.streaming.runner import require_checkpoint, start_stream

_CHANGE_SCHEMA = "change_id bigint, id bigint, changed_at timestamp"
_QUESTION_EVENT_EXPRS = (
    "change_id AS question_change_id",
    "id",
    "changed_at AS asked_at",
)
_TAG_EVENT_EXPRS = ("change_id AS tag_change_id", "tag", "changed_at AS tagged_at")
_SCHEMAS = {
    "askings": _CHANGE_SCHEMA,
    "taggings": f"{_CHANGE_SCHEMA}, tag string",
    "first_hour": (
        "question_change_id bigint, tag_change_id bigint, id bigint, asked_at timestamp, "
        "tag string, tagged_at timestamp"
    ),
}


def start_first_hour_join(
    question_feed: DataFrame,
    tag_feed: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Store deduplicated question and tag events, writing each match once both sides arrive."""
    spark = question_feed.sparkSession
    question_table, tag_table, match_table = _tables(spark, location)
    if question_table.exists() or tag_table.exists():
        require_checkpoint(spark, location)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        questions, tags = (
            batch.where(col("is_tag") == is_tag).drop("is_tag") for is_tag in (0, 1)
        )
        question_days, tag_days = run_concurrently(
            lambda: question_table.add_first_deliveries(
                questions.drop("tag"), batch_id
            ),
            lambda: tag_table.add_first_deliveries(tags, batch_id),
        )
        is_new = col("batch_id") == batch_id
        candidate_tags = make_batch_key_filter(questions, "id")(
            tag_table.read(expand_days(question_days, 0, 1))
        )
        candidate_questions = make_batch_key_filter(tags, "id")(
            question_table.read(expand_days(tag_days, 1, 0))
        )
        matches = run_concurrently(
            lambda: _join_first_hour_events(
                question_table.read(question_days).where(is_new), candidate_tags
            ),
            lambda: _join_first_hour_events(
                candidate_questions.where(~is_new),
                tag_table.read(tag_days).where(is_new),
            ),
        )
        match_table.write(union_all(matches), batch_id)

    creation_events = question_feed.where(col("changed_at") == col("creation_date"))
    streams = [
        creation_events.selectExpr("change_id", "id", "changed_at", "0 AS is_tag"),
        tag_feed.selectExpr("change_id", "id", "changed_at", "tag", "1 AS is_tag"),
    ]
    writer = union_all(streams).writeStream.foreachBatch(join_batch)
    return start_stream(spark, writer, location, interval)


def read_first_hour_tags(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per match so far, plus one per unmatched question creation event."""
    question_table, _, match_table = _tables(spark, location)
    matches = match_table.read().drop(DAY_COLUMN, "batch_id")
    matched_ids = matches.select("question_change_id").distinct()
    questions = question_table.read().selectExpr(*_QUESTION_EVENT_EXPRS)
    return union_all(
        [matches, questions.join(matched_ids, "question_change_id", "left_anti")]
    )


def _tables(spark: SparkSession, location: str) -> list[DayTable]:
    return [
        DayTable(spark, f"{location}/{name}", schema)
        for name, schema in _SCHEMAS.items()
    ]


def _join_first_hour_events(
    question_events: DataFrame, tag_events: DataFrame
) -> DataFrame:
    """Join on question ID and hour bucket, salting hot keys to spread them across tasks."""
    hour_bucket = time_bucket("changed_at", SECONDS_PER_HOUR)
    join_keys = [concat_ws(" ", "id", hour_bucket + offset) for offset in (0, 1)]
    questions = question_events.withColumn("slot", explode(array(*join_keys)))
    questions = questions.selectExpr(*_QUESTION_EVENT_EXPRS, DAY_COLUMN, "slot")
    tags = tag_events.withColumn("slot", join_keys[0]).selectExpr(
        *_TAG_EVENT_EXPRS, "slot"
    )
    if hot_keys := find_hot_keys(tags, "slot"):
        (tags, skewed_tags), (questions, skewed_questions) = hot_keys.split(
            tags
        ), hot_keys.split(questions)
        skewed_pairs = salted_join(skewed_tags, skewed_questions, "slot")
        pairs = tags.join(questions, "slot").unionByName(skewed_pairs)
    else:
        pairs = tags.join(questions, "slot")
    return pairs.where(
        "tagged_at BETWEEN asked_at AND asked_at + INTERVAL 1 HOUR"
    ).drop("slot")
