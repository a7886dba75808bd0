"""Deduplicated, non-null tag rows used as input to reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lag

from askmart.operators.joins import broadcast_if_small
from askmart.operators.skew import find_hot_keys


def join_question_tags(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Return one row per question and distinct tag, dropping orphan tag rows.

    For non-skewed ids, deduplication and the join share one shuffle and sort. Rows with a hot key
    are deduplicated map-side and spread across partitions by tag, and the matching question row
    is broadcast.
    """
    non_null_rows = tag_rows.where(isnotnull("tag")).select("id", "tag")
    hot_keys = find_hot_keys(tag_rows, "id")
    if not hot_keys:
        return _deduplicate(non_null_rows).join(questions, "id")
    non_skewed_rows, skewed_rows = hot_keys.split(non_null_rows)
    non_skewed_questions, skewed_questions = hot_keys.split(questions)
    return (
        _deduplicate(non_skewed_rows)
        .join(non_skewed_questions, "id")
        .unionByName(
            skewed_rows.distinct().join(broadcast_if_small(skewed_questions), "id")
        )
    )


def _deduplicate(df: DataFrame) -> DataFrame:
    previous_tag = lag("tag").over(Window.partitionBy("id").orderBy("tag"))
    flagged = df.withColumn("is_repeat", previous_tag.eqNullSafe(col("tag")))
    return flagged.where(~col("is_repeat")).drop("is_repeat")
