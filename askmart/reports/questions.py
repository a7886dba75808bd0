"""Reports on questions and their life cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    product,
    size,
    sort_array,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    year,
)

from askmart.functions.dates import seconds_between, utc_date, utc_month
from askmart.functions.lifecycle import STATUSES, derive_status
from askmart.operators.rows import unpivot_columns
from askmart.operators.skew import find_hot_keys
from askmart.schemas import DATE_ROLES


def with_tag_lists(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Return one row per question with its distinct tags in file order.

    Hot keys are deduplicated before ``collect_list`` to limit the size of their arrays.
    """
    regular_rows, hot_rows = find_hot_keys(tag_rows, "id").split(
        tag_rows.where(isnotnull("tag"))
    )
    deduped_hot_rows = hot_rows.groupBy("id", "tag").agg(
        F.min("row_pos").alias("row_pos")
    )
    ordered_tags = sort_array(collect_list(struct("row_pos", "tag")))["tag"]
    tag_lists = (
        regular_rows.unionByName(deduped_hot_rows)
        .groupBy("id")
        .agg(array_distinct(ordered_tags).alias("tags"))
    )
    tags = coalesce("tags", array())
    return questions.join(tag_lists, "id", "left").select(
        "id",
        utc_date("creation_date").alias("creation_date"),
        "score",
        derive_status().alias("status"),
        tags.alias("tags"),
        size(tags).alias("n_tags"),
    )


def event_log(questions: DataFrame) -> DataFrame:
    """Explode each question into numbered created, closed and deleted events without a shuffle."""
    events = [
        struct(
            isnull(column).alias("missing"),
            col(column).alias("time"),
            lit(tie_break).alias("tie_break"),
            lit(event).alias("event"),
        )
        for tie_break, (event, column) in enumerate(DATE_ROLES.items())
    ]
    previous_time = get("events", col("pos") - 1)["time"]
    return (
        questions.select("id", sort_array(array(*events)).alias("events"))
        .select("id", "events", posexplode("events"))
        .where(~col("col.missing"))
        .select(
            "id",
            "col.event",
            col("col.time").alias("event_time"),
            utc_date("col.time").alias("event_date"),
            (col("pos") + 1).alias("event_no"),
            seconds_between(previous_time, "col.time").alias("seconds_since_previous"),
        )
    )


def calendar_rollup(questions: DataFrame) -> DataFrame:
    """Roll up question, owner and answer counts and mean score by status and time grain.

    The grains are month, quarter, year and all time. Each owner is counted only in their first
    active month of a period. This turns the eight distinct counts into additive aggregates, so
    the expanded rows are never shuffled.
    """
    month = utc_month("creation_date").alias("month_start")
    per_owner = questions.groupBy(
        "owner_user_id", month, derive_status().alias("status")
    ).agg(
        count("*").alias("n"),
        F.sum("answer_count").alias("answers"),
        F.sum("score").alias("score"),
    )
    last_seen_by_scope = {True: col("last_asked"), False: col("last_in_status")}
    period_starts = {
        grain: trunc("month_start", grain) for grain in ("month", "quarter", "year")
    }
    is_first_in_period = expr(
        "owner_user_id IS NOT NULL AND (last_seen IS NULL OR last_seen < start)"
    )
    return (
        _with_earlier_months(per_owner)
        .select("*", unpivot_columns(last_seen_by_scope, "any_status", "last_seen"))
        .select(
            "*",
            unpivot_columns(
                period_starts | {"all": lit(None).cast("date")}, "grain", "start"
            ),
        )
        .groupBy(
            "grain",
            year("start").alias("year"),
            expr("if(grain = 'year', NULL, quarter(start)) AS quarter"),
            expr("if(grain = 'month', month(start), NULL) AS month"),
            expr("if(any_status, 'All', status) AS status"),
        )
        .agg(
            F.sum("n").alias("n_questions"),
            count_if(is_first_in_period).alias("n_owners"),
            F.sum("answers").alias("n_answers"),
            (F.sum("score") / F.sum("n")).alias("mean_score"),
        )
    )


def open_backlog(questions: DataFrame) -> DataFrame:
    """Count questions opened, ended (closed or deleted) and still open per date with activity."""
    opened_date = utc_date("creation_date")
    end_time = least("closed_date", "deletion_date")
    ended_date = when(end_time.isNotNull(), greatest(utc_date(end_time), opened_date))
    daily_counts = (
        questions.select(
            unpivot_columns(
                {"opened": opened_date, "ended": ended_date}, "event", "date"
            )
        )
        .where(isnotnull("date"))
        .groupBy("date")
        .agg(
            *[count_if(col("event") == e).alias(f"n_{e}") for e in ("opened", "ended")]
        )
    )
    # The unpartitioned window is safe: its input has at most one row per calendar day.
    n_open = F.sum(col("n_opened") - col("n_ended")).over(Window.orderBy("date"))
    return daily_counts.withColumn("n_open", n_open)


def closure_curves(questions: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of questions closed by age in days, per UTC creation year.

    A raw closure rate is biased low for recent years, whose questions have had less time to
    close. Unclosed questions are therefore right-censored at deletion or at the latest timestamp
    in the extract. Questions closed or deleted before their creation time are excluded.
    """
    latest_micros = questions.agg(
        F.max(unix_micros(greatest(*DATE_ROLES.values())))
    ).first()[0]
    end_time = least(
        "closed_date", "deletion_date", timestamp_micros(lit(latest_micros or 0))
    )
    created_on = utc_date("creation_date")
    counts_by_age = (
        questions.where(end_time >= col("creation_date"))
        .groupBy(
            year(created_on).alias("year"),
            datediff(utc_date(end_time), created_on).alias("age_days"),
        )
        .agg(
            count("*").alias("n_ended"),
            count_if(col("closed_date") == end_time).alias("n_closed"),
        )
    )
    # Window partitions stay small: each year has at most one row per age in days.
    year_window = Window.partitionBy("year")
    survival = product(1 - col("n_closed") / col("n_at_risk"))
    return (
        counts_by_age.withColumn(
            "n_at_risk", F.sum("n_ended").over(year_window.orderBy(desc("age_days")))
        )
        .where(col("n_closed") > 0)
        .withColumn("closed_share", 1 - survival.over(year_window.orderBy("age_days")))
        .select("year", "age_days", "n_at_risk", "n_closed", "closed_share")
    )


def _with_earlier_months(per_owner: DataFrame) -> DataFrame:
    """Add the month of each owner's previous row, both overall and within the same status."""
    # Window partitions stay small: each owner has at most one row per month and status.
    owner_window = Window.partitionBy("owner_user_id").orderBy("month_start", "status")
    preceding_window = owner_window.rowsBetween(Window.unboundedPreceding, -1)
    per_status = []
    for status in STATUSES:
        has_status = col("status") == status
        last_active_month = F.max(when(has_status, col("month_start"))).over(
            preceding_window
        )
        per_status.append(when(has_status, last_active_month))
    return per_owner.withColumns(
        {
            "last_asked": F.max("month_start").over(preceding_window),
            "last_in_status": coalesce(*per_status),
        }
    )
