"""Reports on question owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
)

from askmart.functions.dates import (
    SECONDS_PER_DAY,
    month_number,
    seconds_between,
    utc_date,
    utc_month,
)
from askmart.functions.hashing import set_digest
from askmart.model.tagging import join_question_tags
from askmart.operators.rows import unpivot_columns
from askmart.operators.running import previous_non_null, with_running_aggregates

# 2^14 registers: about 8 KB per sketch at most, and a standard error of 0.8%.
SKETCH_BITS = 14


def filter_known_owners(questions: DataFrame) -> DataFrame:
    """Return questions with a non-null ``owner_user_id``."""
    return questions.where(isnotnull("owner_user_id"))


def activity_summary(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Build an owner dimension with activity metrics, distinct tag count and most used tag."""
    activity = (
        filter_known_owners(questions)
        .groupBy("owner_user_id")
        .agg(
            count("*").alias("n_questions"),
            count("closed_date").alias("n_closed"),
            F.min("creation_date").alias("first_asked"),
            F.max("creation_date").alias("last_asked"),
            F.sum("score").alias("total_score"),
        )
    )
    tag_counts = (
        join_question_tags(filter_known_owners(questions), tag_rows)
        .groupBy("owner_user_id", "tag")
        .count()
    )
    tag_summary = tag_counts.groupBy("owner_user_id").agg(
        count("*").alias("n_tags"),
        min_by("tag", struct(-col("count"), "tag")).alias("main_tag"),
    )
    return activity.join(tag_summary, "owner_user_id", "left").fillna(0, ["n_tags"])


def cohort_retention(questions: DataFrame) -> DataFrame:
    """Compute monthly retention for owner cohorts, defined by the month of their first question."""
    active_months = filter_known_owners(questions).select(
        "owner_user_id", utc_month("creation_date").alias("month")
    )
    # Both windows have small partitions, with at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("owner_user_id"))
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    months_since = month_number("month") - month_number("cohort_month")
    return (
        active_months.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def find_reposts(
    questions: DataFrame, tag_rows: DataFrame, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find questions posted up to ``within_seconds`` after one with the same owner and tag set."""
    owned_questions = filter_known_owners(questions).select(
        "id", "owner_user_id", "creation_date", isnotnull("closed_date").alias("closed")
    )
    tagged_questions = join_question_tags(owned_questions, tag_rows)
    with_previous_df = with_running_aggregates(
        tagged_questions.groupBy(*owned_questions.columns).agg(
            set_digest("tag").alias("tag_set")
        ),
        ["owner_user_id", "tag_set"],
        ["creation_date", "id"],
        earlier=previous_non_null(struct("id", "creation_date", "closed")),
    )
    return with_previous_df.select(
        "id",
        col("earlier.id").alias("previous_id"),
        "owner_user_id",
        seconds_between("earlier.creation_date", "creation_date").alias("gap_seconds"),
        col("earlier.closed").alias("previous_closed"),
    ).where(col("gap_seconds") <= within_seconds)


def owner_sketch() -> Column:
    """Aggregate a group's owner ids into a HyperLogLog sketch."""
    return hll_sketch_agg("owner_user_id", SKETCH_BITS)


def daily_owner_sketches(questions: DataFrame) -> DataFrame:
    """Compute the question count and a bounded-size owner sketch for each UTC day."""
    return questions.groupBy(utc_date("creation_date").alias("date")).agg(
        count("*").alias("n_questions"), owner_sketch().alias("owners")
    )


def roll_up_owner_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up question counts and approximate distinct owners by day, month, year and overall."""
    periods = {
        "day": col("date"),
        "month": trunc("date", "month"),
        "year": trunc("date", "year"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.select(
            unpivot_columns(periods, "grain", "period_start"), "n_questions", "owners"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_questions").alias("n_questions"),
            hll_sketch_estimate(hll_union_agg("owners")).alias("approx_owners"),
        )
    )
