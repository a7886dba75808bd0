"""Audits for data quality issues that row count and uniqueness checks don't detect."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from askmart.functions.dates import missed_daily_run, seconds_between, utc_date
from askmart.model.star import fingerprinted
from askmart.operators.joins import null_safe_join
from askmart.operators.rows import cross_join_aggregates, unpivot_columns, union_all
from askmart.operators.running import min_after, with_running_aggregates
from askmart.operators.skew import find_hot_keys
from askmart.schemas import Dataset
from askmart.storage.workspace import materialize

BASELINE_WEEKS = 4


def find_referential_violations(
    questions: DataFrame, tag_rows: DataFrame, previous_questions: DataFrame
) -> DataFrame:
    """Return ids that have tag rows but no question, or a question but no tag rows."""
    tag_counts = tag_rows.groupBy("id").agg(count("*").alias("n_tag_rows"))
    return (
        tag_counts.join(questions.select("id", lit(True).alias("asked")), "id", "full")
        .where(isnull("asked") | isnull("n_tag_rows"))
        .join(
            previous_questions.select("id", lit(True).alias("asked_before")),
            "id",
            "left",
        )
        .select(
            "id",
            when(col("asked"), "untagged").otherwise("orphan_tags").alias("problem"),
            zeroifnull("n_tag_rows").alias("n_tag_rows"),
            isnotnull("asked_before").alias("in_previous_extract"),
        )
    )


def find_rule_violations(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Validate questions and their tags, returning one row per question and violated rule."""
    question_rules = {
        "closed_before_created": col("closed_date") < col("creation_date"),
        "deleted_before_created": col("deletion_date") < col("creation_date"),
        "closed_after_deleted": col("closed_date") > col("deletion_date"),
        "negative_answer_count": col("answer_count") < 0,
    }
    tag_rules = {
        "repeated_tag": isnotnull("tag") & (col("count") > 1),
        "missing_tag": isnull("tag") | (col("tag") == ""),
    }
    tag_violations = _unpivot_violations(
        tag_rows.groupBy("id", "tag").count(), tag_rules
    ).distinct()
    return _unpivot_violations(questions, question_rules).unionByName(
        tag_violations.join(questions, "id", "semi")
    )


def audit_fingerprints(
    dataset: Dataset, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return a one-row summary of fingerprint stability and collisions across two extracts.

    ``n_unstable`` counts distinct records with multiple fingerprints. ``n_missed`` counts ids where
    a hash collision would hide a change. Both must be 0.
    """
    combined_df = union_all(
        fingerprinted(df.select(*dataset.columns), dataset).withColumn(
            "extract", lit(index)
        )
        for index, df in enumerate([before, after])
    )
    distinct_records = combined_df.groupBy(*dataset.columns).agg(
        count("*").alias("n_rows"),
        (F.min("extract") < F.max("extract")).alias("in_both"),
        F.min("hash_key").alias("lowest"),
        F.max("hash_key").alias("highest"),
    )
    distinct_records = materialize(
        distinct_records.select("id", "n_rows", "in_both", "lowest", "highest")
    )
    hash_key = explode(array_distinct(array("lowest", "highest"))).alias("hash_key")
    hashes = distinct_records.select("id", hash_key)
    collisions = materialize(hashes.groupBy("hash_key").count().where(col("count") > 1))
    collisions_by_id = (
        hashes.join(collisions, "hash_key", "left_semi")
        .groupBy("id", "hash_key")
        .count()
    )
    metrics = cross_join_aggregates(
        distinct_records.agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_contents"),
            count_if("in_both").alias("n_in_both"),
            count_if(col("lowest") < col("highest")).alias("n_unstable"),
        ),
        collisions_by_id.where(col("count") > 1).agg(
            count_distinct("id").alias("n_missed")
        ),
        collisions.agg(F.sum(col("count") - 1).alias("n_reused")),
    ).fillna(0)
    n_fingerprints = col("n_contents") + col("n_unstable") - col("n_reused")
    return metrics.select(
        lit(dataset.name).alias("dataset"), "*", n_fingerprints.alias("n_fingerprints")
    ).drop("n_reused")


def find_spelling_variants(tag_rows: DataFrame) -> DataFrame:
    """Return tags differing only in case, padding or Unicode form, with the most used spelling."""

    # Spark has no Unicode normalisation. The UDF processes each distinct tag once, not each row.
    @arrow_udf("string")
    def normalize_tags(tags: pa.Array) -> pa.Array:
        normalized = (
            unicodedata.normalize("NFKC", tag or "") for tag in tags.to_pylist()
        )
        return pa.array(
            [tag.lower().strip(" \t\r\n") for tag in normalized], pa.string()
        )

    tag_counts = (
        tag_rows.where(isnotnull("tag")).groupBy("tag").agg(count("*").alias("n_rows"))
    )
    spellings = materialize(
        tag_counts.withColumn("folded", normalize_tags("tag"))
    ).where(col("folded") != "")
    canonical_tags = spellings.groupBy("folded").agg(
        count("*").alias("n_spellings"),
        min_by("tag", struct(-col("n_rows"), "tag")).alias("preferred_tag"),
    )
    variants = null_safe_join(
        spellings, canonical_tags.where(col("n_spellings") > 1), ["folded"], "inner"
    )
    return variants.select("tag", "folded", "n_rows", "preferred_tag")


def audit_feed_deliveries(feed: DataFrame) -> DataFrame:
    """Report duplicates, missed daily runs, out-of-order arrivals and delay per UTC change date.

    ``n_overtaken`` counts changes where a strictly later change to the same id arrived strictly earlier.
    """
    order_columns = ["changed_at", "arrived_at", "change_id"]
    changes = feed.groupBy("id", *order_columns).agg(count("*").alias("n_deliveries"))
    # Ties in changed_at are broken by arrival time, so they never count as out of order.
    changes = with_running_aggregates(
        changes,
        ["id"],
        order_columns,
        find_hot_keys(feed, "id"),
        next_arrival=min_after("arrived_at"),
    )
    return changes.groupBy(utc_date("changed_at").alias("change_date")).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        count("*").alias("n_changes"),
        count_if(missed_daily_run("changed_at", "arrived_at")).alias("n_missed_run"),
        count_if(col("next_arrival") < col("arrived_at")).alias("n_overtaken"),
        F.max(seconds_between("changed_at", "arrived_at")).alias("max_delay_seconds"),
    )


def detect_volume_anomalies(questions: DataFrame) -> DataFrame:
    """Compare each calendar day's question count with the trailing mean for the same weekday."""
    daily_counts = questions.groupBy(utc_date("creation_date").alias("date")).count()
    calendar = daily_counts.agg(sequence(F.min("date"), F.max("date")).alias("dates"))
    all_days = calendar.select(explode("dates").alias("date")).join(
        daily_counts, "date", "left"
    )
    actual = col("n_questions")
    expected = col("expected")
    baseline_window = (
        Window.partitionBy(weekday("date"))
        .orderBy("date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    has_baseline = count("*").over(baseline_window) == BASELINE_WEEKS
    volume_status = (
        when(actual > 2 * expected, "high")
        .when(actual < expected / 2, "low")
        .when(expected.isNotNull(), "normal")
    )
    return (
        all_days.select("date", zeroifnull("count").alias("n_questions"))
        .withColumn("expected", when(has_baseline, avg(actual).over(baseline_window)))
        .withColumn("verdict", volume_status)
    )


def _unpivot_violations(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return (
        rows.select("id", unpivot_columns(rules, "rule_name", "broken"))
        .where("broken")
        .drop("broken")
    )
