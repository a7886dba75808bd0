"""Maintain the fact table, monthly report and status transitions from the question change feed.

Changes are applied in event-time order, however late they arrive. The stored tables are the only
state, and each micro-batch writes only the rows that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from askmart.functions.lifecycle import OPEN, derive_status
from askmart.model.history import CHANGE_ORDER, get_latest_changes
from askmart.model.star import fact_question, fingerprinted
from askmart.operators.joins import null_safe_join
from askmart.operators.rows import union_all
from askmart.operators.running import previous_non_null, with_running_aggregates
from askmart.schemas import FACT_QUESTION, QUESTION
from askmart.session import run_concurrently
from askmart.storage.store import TableStore
from askmart.storage.workspace import materialize
from askmart.streaming.feeds import min_timestamp_literal, make_batch_key_filter
from askmart.streaming.runner import start_table_maintenance, open_stream_store

MONTHLY_ACTIVITY = "monthlyActivity"
STATUS_LOG = "statusLog"

_MONTHLY_COUNTS = ("n_questions", "n_with_answer_count", "n_answers")
_STATUS_LOG_SCHEMA = "change_id bigint, id bigint, changed_at timestamp, old_status string, new_status string"


def start_fact_upsert(
    feed: DataFrame, questions: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the change feed into ``factQuestion``, using ``questions`` for the initial load.

    ``last_changed_at`` and ``last_change_id`` identify the change that produced each row.
    """

    def create_tables(store: TableStore) -> None:
        store.replace(FACT_QUESTION, _build_initial_fact(questions))

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        fact = store.read(FACT_QUESTION, only=make_batch_key_filter(batch, "id"))
        store.merge(FACT_QUESTION, _select_newer_rows(fact, batch), ["id"])

    return start_table_maintenance(feed, location, apply_batch, create_tables, interval)


def start_monthly_activity(
    feed: DataFrame, questions: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``monthlyActivity`` and the fact table used to retract old values."""

    def create_tables(store: TableStore) -> None:
        fact = _build_initial_fact(questions)
        run_concurrently(
            lambda: store.replace(FACT_QUESTION, fact),
            lambda: store.replace(
                MONTHLY_ACTIVITY, _month_totals(_monthly_deltas(fact, 1))
            ),
        )

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        fact = materialize(
            store.read(FACT_QUESTION, only=make_batch_key_filter(batch, "id"))
        )
        upserts = materialize(_select_newer_rows(fact, batch))
        superseded = fact.join(upserts, "id", "left_semi")
        current_totals = store.read(MONTHLY_ACTIVITY)
        contributions = [
            current_totals,
            _monthly_deltas(upserts, 1),
            _monthly_deltas(superseded, -1),
        ]
        run_concurrently(
            lambda: store.merge(FACT_QUESTION, upserts, ["id"]),
            lambda: store.replace(
                MONTHLY_ACTIVITY, _month_totals(union_all(contributions))
            ),
        )

    return start_table_maintenance(feed, location, apply_batch, create_tables, interval)


def start_status_transitions(
    feed: DataFrame, questions: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Log each change's old and new status. A late change corrects the next entry's old status."""

    def create_tables(store: TableStore) -> None:
        store.create(STATUS_LOG, _STATUS_LOG_SCHEMA)

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        key_filter = make_batch_key_filter(batch, "id")
        upserts = _revised_log_rows(
            store.read(STATUS_LOG, key_filter), batch, key_filter(questions)
        )
        store.merge(STATUS_LOG, upserts, ["change_id"])

    return start_table_maintenance(feed, location, apply_batch, create_tables, interval)


def read_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the logged changes that closed, deleted or reopened a question."""
    status_log = open_stream_store(spark, location).read(STATUS_LOG)
    return status_log.where(col("old_status") != col("new_status"))


def _changes_to_fact(changes: DataFrame) -> DataFrame:
    fact = fact_question(fingerprinted(changes, QUESTION), *CHANGE_ORDER)
    return fact.withColumnsRenamed({name: f"last_{name}" for name in CHANGE_ORDER})


def _build_initial_fact(questions: DataFrame) -> DataFrame:
    null_columns = {
        "changed_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("bigint"),
    }
    return _changes_to_fact(questions.withColumns(null_columns))


def _select_newer_rows(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Return fact rows for the batch's latest change per ID, if newer than any stored version."""
    stored_versions = fact.where(
        isnotnull("last_change_id")
        & (col("last_changed_at") >= min_timestamp_literal(batch, "changed_at"))
    ).select(
        "id", struct(*[col(f"last_{n}").alias(n) for n in CHANGE_ORDER]).alias("stored")
    )
    is_newer = isnull("stored") | (struct(*CHANGE_ORDER) > col("stored"))
    return _changes_to_fact(
        get_latest_changes(batch, "id")
        .join(stored_versions, "id", "left")
        .where(is_newer)
    )


def _monthly_deltas(fact: DataFrame, sign: int) -> DataFrame:
    counts = zip(
        _MONTHLY_COUNTS, (lit(1), isnotnull("answer_count"), col("answer_count"))
    )
    return fact.select(
        year("creation_date").alias("year"),
        month("creation_date").alias("month"),
        *[(count.cast("bigint") * sign).alias(name) for name, count in counts],
    )


def _month_totals(contributions: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _MONTHLY_COUNTS]
    totals = contributions.groupBy("year", "month").agg(*sums)
    n_answers = when(col("n_with_answer_count") > 0, col("n_answers"))
    return totals.where(col("n_questions") > 0).withColumn("n_answers", n_answers)


def _revised_log_rows(
    status_log: DataFrame, batch: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the batch's new log rows and the existing rows whose ``old_status`` it changes."""
    min_changed_at = min_timestamp_literal(batch, "changed_at")
    incoming = batch.select("id", *CHANGE_ORDER, derive_status().alias("new_status"))
    # For history before the batch's earliest event, only each question's latest change matters.
    prior_changes = get_latest_changes(
        status_log.where(col("changed_at") < min_changed_at), "id"
    )
    changes = (
        union_all(
            [
                incoming,
                prior_changes,
                status_log.where(col("changed_at") >= min_changed_at),
            ]
        )
        .groupBy(*incoming.columns)
        .agg(F.max("old_status").alias("logged_status"))
    )
    history = with_running_aggregates(
        changes, ["id"], CHANGE_ORDER, preceding=previous_non_null("new_status")
    )
    initial_statuses = questions.select("id", derive_status().alias("starting"))
    return (
        null_safe_join(
            history.where(col("changed_at") >= min_changed_at), initial_statuses, ["id"]
        )
        .withColumn("old_status", coalesce("preceding", "starting", lit(OPEN)))
        .where(~col("old_status").eqNullSafe(col("logged_status")))
        .select(*status_log.columns)
    )
