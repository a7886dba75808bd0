"""Sessionize a stream of questions by owner.

Spark's session windows need a watermark, which drops late questions. Here the sessions table is
the state, so an arbitrarily late question can still extend a session or merge two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from askmart.functions.dates import seconds_between, time_bucket
from askmart.reports.owners import filter_known_owners
from askmart.storage.store import TableStore
from askmart.storage.workspace import materialize
from askmart.streaming.feeds import min_timestamp_literal, make_batch_key_filter
from askmart.streaming.runner import start_table_maintenance

OWNER_SESSIONS = "ownerSessions"
GAP_SECONDS = 1800

_OWNER = "owner_user_id"
_SCHEMA = (
    "owner_user_id bigint, first_asked timestamp, last_asked timestamp, "
    "n_questions bigint, n_closed bigint"
)


def start_owner_sessions(
    questions: DataFrame,
    location: str,
    interval: str | None = None,
    gap_seconds: int = GAP_SECONDS,
) -> StreamingQuery:
    """Incrementally update ``ownerSessions``. A gap over ``gap_seconds`` starts a new session."""

    def create_tables(store: TableStore) -> None:
        store.create(OWNER_SESSIONS, _SCHEMA)

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        cutoff = timestamp_seconds(
            unix_seconds(min_timestamp_literal(batch, "creation_date")) - gap_seconds
        )
        existing_sessions = store.read(
            OWNER_SESSIONS, only=make_batch_key_filter(batch, _OWNER)
        )
        affected_sessions = materialize(
            existing_sessions.where(col("last_asked") >= cutoff)
        )
        spans = affected_sessions.unionByName(_build_session_spans(batch, gap_seconds))
        store.delete(OWNER_SESSIONS, affected_sessions.select(_OWNER, "first_asked"))
        store.append(OWNER_SESSIONS, _merge_spans(spans, gap_seconds))

    return start_table_maintenance(
        filter_known_owners(questions), location, apply_batch, create_tables, interval
    )


def owner_sessions(questions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Compute the same sessions as the streaming query from a static table of questions."""
    return _merge_spans(
        _build_session_spans(filter_known_owners(questions), gap_seconds), gap_seconds
    )


def _build_session_spans(questions: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate by owner and gap-sized time bucket; each group always falls in one session."""
    buckets = questions.groupBy(
        _OWNER, time_bucket("creation_date", gap_seconds).alias("slot")
    )
    return buckets.agg(
        F.min("creation_date").alias("first_asked"),
        F.max("creation_date").alias("last_asked"),
        count("*").alias("n_questions"),
        count("closed_date").alias("n_closed"),
    ).drop("slot")


def _merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans that overlap or lie within the gap. An owner has at most two per time bucket."""
    owner_window = Window.partitionBy(_OWNER).orderBy("first_asked", "last_asked")
    max_previous_end = F.max("last_asked").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            seconds_between(max_previous_end, "first_asked") > gap_seconds,
        )
        .withColumn("session_no", count_if("after_pause").over(owner_window))
        .groupBy(_OWNER, "session_no")
        .agg(
            F.min("first_asked").alias("first_asked"),
            F.max("last_asked").alias("last_asked"),
            F.sum("n_questions").alias("n_questions"),
            F.sum("n_closed").alias("n_closed"),
        )
        .drop("session_no")
    )
