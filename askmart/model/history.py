"""Question history built from a change feed with duplicate and out-of-order records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    zeroifnull,
)

from askmart.functions.dates import utc_date
from askmart.functions.lifecycle import STATUSES, derive_status
from askmart.operators.ranking import top_k_per_group
from askmart.operators.rows import unpivot_columns, union_all
from askmart.operators.running import (
    next_non_null,
    previous_non_null,
    sum_before,
    with_running_aggregates,
)
from askmart.operators.skew import find_hot_keys
from askmart.schemas import QUESTION
from askmart.storage.workspace import materialize

# Sort columns that put a question's changes in the order they took effect.
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key."""
    newest_first = [desc(name) for name in CHANGE_ORDER]
    return top_k_per_group(feed, keys, newest_first, 1, "_place").drop("_place")


def build_question_history(question_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per question version and its validity period.

    Consecutive versions with identical values are collapsed into one row.
    """
    state = struct(*[name for name in QUESTION.columns if name != "id"])
    versions = get_latest_changes(question_feed, "id", "changed_at").select(
        "id", col("changed_at").alias("valid_from"), state.alias("state")
    )
    hot_keys = find_hot_keys(question_feed, "id")
    with_previous = with_running_aggregates(
        versions, ["id"], ["valid_from"], hot_keys, earlier=previous_non_null("state")
    )
    changed_versions = with_previous.where(
        ~col("state").eqNullSafe(col("earlier"))
    ).drop("earlier")
    periods = with_running_aggregates(
        changed_versions,
        ["id"],
        ["valid_from"],
        hot_keys,
        n_earlier=sum_before(lit(1)),
        valid_to=next_non_null("valid_from"),
    )
    return periods.select(
        "id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "state.score",
        "state.owner_user_id",
        "state.answer_count",
        derive_status("state.closed_date", "state.deletion_date").alias("status"),
    )


def get_state_at_tagging(
    tag_feed: DataFrame, question_feed: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each tagging event with the question's state at that point in time.

    This as-of join unions tagging events and versions into one timeline per question and
    forward-fills the state, which avoids joining each event to every version. The extract row has
    a null timestamp, so it sorts first.
    """

    def state_struct(source: str) -> Column:
        values = ["score", "answer_count", derive_status().alias("status")]
        return struct(lit(source).alias("found_in"), *values).alias("state")

    changes = union_all(
        [
            question_feed.select("id", *CHANGE_ORDER, state_struct("feed")),
            tag_feed.select("id", *CHANGE_ORDER, "tag"),
        ]
    )
    events = union_all(
        [changes.distinct(), questions.select("id", state_struct("extract"))]
    )
    timeline = with_running_aggregates(
        events.withColumn("is_tagging", isnull("state")),
        ["id"],
        ["changed_at", "is_tagging", "change_id"],
        find_hot_keys(changes, "id"),
        latest=previous_non_null("state"),
    )
    return (
        timeline.where("is_tagging")
        .select(
            "change_id", "id", "tag", col("changed_at").alias("tagged_at"), "latest.*"
        )
        .fillna({"found_in": "none"})
    )


def build_daily_snapshots(questions: DataFrame, question_feed: DataFrame) -> DataFrame:
    """Return end-of-day question, score and answer totals per status for each UTC day with changes.

    Totals are computed from deltas to avoid rebuilding the table for each day. A question's last
    change of the day adds its new state and subtracts its previous one, and the running sum of
    these deltas is added to the extract's totals.
    """
    measures = ["n_questions", "total_score", "n_answers"]
    measure_exprs = (lit(1), col("score"), zeroifnull("answer_count"))
    state = struct(
        derive_status().alias("status"),
        *[
            expr.cast("bigint").alias(name)
            for name, expr in zip(measures, measure_exprs)
        ],
    )
    dated_changes = question_feed.withColumn("snapshot_date", utc_date("changed_at"))
    # Both windows have at most one row per calendar day in each partition.
    question_window = Window.partitionBy("id").orderBy("snapshot_date")
    status_window = Window.partitionBy("status").orderBy("snapshot_date")
    deltas = materialize(
        get_latest_changes(dated_changes, "id", "snapshot_date")
        .select("id", "snapshot_date", state.alias("new"))
        .join(questions.select("id", state.alias("initial")), "id", "left")
        .withColumn("old", coalesce(lag("new").over(question_window), "initial"))
        .select(
            "snapshot_date",
            unpivot_columns({1: col("new"), -1: col("old")}, "sign", "state"),
        )
        .where(isnotnull("state"))
        .groupBy("snapshot_date", "state.status")
        .agg(
            *[F.sum(col("sign") * col("state")[name]).alias(name) for name in measures]
        )
    )
    date_status_spine = deltas.select(
        "snapshot_date", explode(lit(STATUSES)).alias("status")
    )
    return (
        union_all([deltas, date_status_spine, questions.select(inline(array(state)))])
        .groupBy("snapshot_date", "status")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns({name: F.sum(name).over(status_window) for name in measures})
        .where(isnotnull("snapshot_date") & (col("n_questions") > 0))
    )
