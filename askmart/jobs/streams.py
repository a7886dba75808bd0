"""Streaming jobs that process all available input, stop, and return their output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.schemas import FACT_QUESTION, QUESTION
from askmart.sources.tables import read_table, stream_table
from askmart.storage.workspace import resolve_output_location
from askmart.streaming import first_tags, landing, questions, sessions, tags
from askmart.streaming.runner import open_stream_store


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each question archive exactly once and return row totals per archive."""
    location = resolve_output_location(spark, output_dir)
    archives = stream_table(spark, data_dir, "question_archives")
    landing.start_archive_ingest(archives, QUESTION, location).awaitTermination()
    return landing.archive_totals(landing.read_ingested(spark, QUESTION, location))


def stream_feed_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated changes to daily partitions, routing late arrivals separately."""
    location = resolve_output_location(spark, output_dir)
    feed = stream_table(spark, data_dir, "question_feed")
    landing.start_feed_landing(feed, location).awaitTermination()
    landed_changes = landing.read_landed_feed(spark, location)
    return landed_changes.select(
        "change_id", "id", "changed_at", "change_date", "score", "destination"
    )


def stream_fact_question_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the question fact. Late or duplicate changes never overwrite newer ones."""
    location = resolve_output_location(spark, output_dir)
    questions.start_fact_upsert(
        *_read_feed_and_extract(spark, data_dir), location
    ).awaitTermination()
    fact = open_stream_store(spark, location).read(FACT_QUESTION)
    value_columns = [
        "creation_datetime",
        "score",
        "owner_user_id",
        "answer_count",
        "status",
    ]
    return fact.select("id", *value_columns, "last_change_id")


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly report, replacing each changed question's contribution."""
    location = resolve_output_location(spark, output_dir)
    feed, extract = _read_feed_and_extract(spark, data_dir)
    questions.start_monthly_activity(feed, extract, location).awaitTermination()
    return open_stream_store(spark, location).read(questions.MONTHLY_ACTIVITY)


def stream_status_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit close, delete and reopen transitions in event order."""
    location = resolve_output_location(spark, output_dir)
    feed, extract = _read_feed_and_extract(spark, data_dir)
    questions.start_status_transitions(feed, extract, location).awaitTermination()
    return questions.read_transitions(spark, location)


def stream_questions_per_tag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-tag report using a stream-static join of tags to questions."""
    location = resolve_output_location(spark, output_dir)
    tag_rows = stream_table(spark, data_dir, "question_tags")
    extract = read_table(spark, data_dir, "questions")
    tags.start_questions_per_tag(tag_rows, extract, location).awaitTermination()
    return open_stream_store(spark, location).read(tags.QUESTIONS_PER_TAG)


def stream_tag_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to new tags and append to the bridge table."""
    location = resolve_output_location(spark, output_dir)
    feed = stream_table(spark, data_dir, "tag_feed")
    tag_rows = read_table(spark, data_dir, "question_tags")
    tags.start_tag_dimension(feed, tag_rows, location).awaitTermination()
    return tags.read_tag_dimension(spark, location)


def stream_trending_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most frequently added tags per seven-day window, sliding daily."""
    location = resolve_output_location(spark, output_dir)
    tags.start_trending_tags(
        stream_table(spark, data_dir, "tag_feed"), location
    ).awaitTermination()
    return open_stream_store(spark, location).read(tags.TRENDING_TAGS)


def stream_question_tag_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join new questions to the tags added in their first hour, keeping untagged questions."""
    location = resolve_output_location(spark, output_dir)
    feeds = [
        stream_table(spark, data_dir, name) for name in ("question_feed", "tag_feed")
    ]
    first_tags.start_first_hour_join(*feeds, location).awaitTermination()
    return first_tags.read_first_hour_tags(spark, location)


def stream_owner_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the question stream into activity sessions per owner."""
    location = resolve_output_location(spark, output_dir)
    question_stream = stream_table(spark, data_dir, "questions")
    sessions.start_owner_sessions(question_stream, location).awaitTermination()
    return open_stream_store(spark, location).read(sessions.OWNER_SESSIONS)


def _read_feed_and_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "question_feed"), read_table(
        spark, data_dir, "questions"
    )
