"""Reports on tags. Each question is counted once per distinct non-null tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from askmart.functions.dates import (
    SECONDS_PER_HOUR,
    month_number,
    seconds_between,
    utc_date,
    utc_month,
)
from askmart.functions.lifecycle import STATUSES, derive_status
from askmart.model.tagging import join_question_tags
from askmart.operators.joins import skew_join, null_safe_join
from askmart.operators.quantiles import quantile, ranked_histogram
from askmart.operators.ranking import top_k_per_group
from askmart.operators.rows import union_all
from askmart.operators.running import sum_before, with_running_aggregates
from askmart.reports.owners import owner_sketch
from askmart.storage.workspace import materialize


def monthly_counts(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Count questions by ``tag`` and ``month_start``, omitting months in which a tag has none."""
    question_months = questions.select(
        "id", utc_month("creation_date").alias("month_start")
    )
    tagged = join_question_tags(question_months, tag_rows)
    return tagged.groupBy("tag", "month_start").agg(count("*").alias("n_questions"))


def monthly_trend(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Compute each tag's monthly volume, share of all questions, growth and running total."""
    monthly_totals = questions.groupBy(
        utc_month("creation_date").alias("month_start")
    ).count()
    # Window partitions stay small: each tag has at most one row per calendar month.
    tag_window = Window.partitionBy("tag").orderBy("month_no")
    n = col("n_questions")

    def change_since(months_ago: int) -> Column:
        return n - zeroifnull(
            F.sum(n).over(tag_window.rangeBetween(-months_ago, -months_ago))
        )

    return (
        null_safe_join(
            monthly_counts(questions, tag_rows), monthly_totals, ["month_start"]
        )
        .withColumn("month_no", month_number("month_start"))
        .select(
            "tag",
            "month_start",
            n,
            (n / col("count")).alias("share"),
            change_since(1).alias("change_on_month"),
            change_since(12).alias("change_on_year"),
            F.sum(n).over(tag_window).alias("running_total"),
        )
    )


def top_per_year(questions: DataFrame, tag_rows: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top ``k`` tags by question count.

    The previous year's rank is included even if it was outside the top ``k``.
    """
    question_years = questions.select(
        "id", year(utc_date("creation_date")).alias("year")
    )
    counts = (
        join_question_tags(question_years, tag_rows)
        .groupBy("year", "tag")
        .agg(count("*").alias("n_questions"), (-count("*")).alias("most_first"))
    )
    ranked = with_running_aggregates(
        counts, ["year"], ["most_first", "tag"], n_ahead=sum_before(lit(1))
    )
    rank = (col("n_ahead") + 1).cast("int")
    previous_ranks = ranked.select(
        (col("year") + 1).alias("year"), "tag", rank.alias("previous_rank")
    )
    return (
        ranked.where(rank <= k)
        .join(previous_ranks, ["year", "tag"], "left")
        .select("year", rank.alias("tag_rank"), "tag", "n_questions", "previous_rank")
    )


def outcome_scorecard(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Summarize status counts, answered share, mean score and distinct owners per tag."""
    tagged = join_question_tags(
        questions.withColumn("status", derive_status()), tag_rows
    )
    return tagged.groupBy("tag").agg(
        count("*").alias("n_questions"),
        *[
            count_if(col("status") == name).alias(f"n_{name.lower()}")
            for name in STATUSES
        ],
        avg((col("answer_count") > 0).cast("int")).alias("answered_share"),
        avg("score").alias("mean_score"),
        count_distinct("owner_user_id").alias("n_owners"),
    )


def allocated_totals(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Sum questions, score and answers per tag, allocating each question evenly across its tags.

    Unweighted per-tag totals count a question once for every tag. Allocated totals add up to the
    forum-wide totals, with untagged questions grouped under the null tag.
    """
    measures = questions.select("id", "score", "answer_count")
    tagged = materialize(join_question_tags(measures, tag_rows))
    tag_counts = tagged.groupBy("id").agg(count("*").alias("n_tags"))
    untagged = measures.join(tag_counts, "id", "left_anti").withColumn("n_tags", lit(1))
    # Sum the integers per divisor before dividing to minimize floating-point error.
    subtotals = (
        union_all([skew_join(tagged, tag_counts, "id"), untagged])
        .groupBy("tag", "n_tags")
        .agg(
            count("*").alias("questions"),
            F.sum("score").alias("score"),
            F.sum("answer_count").alias("answers"),
        )
    )
    return subtotals.groupBy("tag").agg(
        F.sum("questions").alias("n_questions"),
        *[
            expr(f"sum({name} / n_tags) AS allocated_{name}")
            for name in subtotals.columns[2:]
        ],
    )


def top_questions(questions: DataFrame, tag_rows: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-scoring questions per tag, excluding deleted questions."""
    tagged = join_question_tags(questions.where(isnull("deletion_date")), tag_rows)
    top_k = top_k_per_group(tagged, ["tag"], [desc("score"), "id"], k, "question_rank")
    return top_k.select("tag", "question_rank", "id", "score", "answer_count")


def time_to_close(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile time to close per tag, in hours."""
    hours = seconds_between("creation_date", "closed_date") / SECONDS_PER_HOUR
    closed = questions.where(col("closed_date") >= col("creation_date"))
    durations = join_question_tags(closed.select("id", hours.alias("value")), tag_rows)
    return (
        ranked_histogram(durations, ["tag"])
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n_closed"),
            F.sum(when(col("value") <= 24, col("n")).otherwise(0)).alias(
                "n_within_day"
            ),
            quantile(0.5).alias("median_hours"),
            quantile(0.9).alias("p90_hours"),
        )
    )


def approximate_owners(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Return each tag's row count, including duplicates, and approximate distinct owner count."""
    tagged = skew_join(tag_rows, questions, "id").where(isnotnull("tag"))
    return tagged.groupBy("tag").agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(owner_sketch()).alias("approx_owners"),
    )
