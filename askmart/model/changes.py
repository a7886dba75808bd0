"""Change detection between two full extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from askmart.functions.lifecycle import derive_status
from askmart.model.star import assign_tag_keys, tag_members
from askmart.operators.rows import union_all
from askmart.schemas import QUESTION, QUESTION_TAG
from askmart.session import map_concurrently


def diff_row_counts(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return groups whose ``n_before`` and ``n_after`` row counts differ. Grouping is null-safe."""
    combined = union_all(
        df.select(*columns, lit(is_after).alias("is_after"))
        for df, is_after in ((before, False), (after, True))
    )
    counts = combined.groupBy(*columns).agg(
        count_if(~col("is_after")).alias("n_before"),
        count_if("is_after").alias("n_after"),
    )
    return counts.where(col("n_before") != col("n_after"))


def diff_questions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserted, deleted and updated questions with changed columns and old/new status."""
    value_columns = [name for name in QUESTION.columns if name != "id"]
    old, new = col("old"), col("new")

    def derive_status_or_null(record: Column) -> Column:
        return when(
            record.isNotNull(),
            derive_status(record["closed_date"], record["deletion_date"]),
        )

    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name) for name in value_columns
    ]
    return (
        before.select("id", struct(*value_columns).alias("old"))
        .join(after.select("id", struct(*value_columns).alias("new")), "id", "full")
        .where(~old.eqNullSafe(new))
        .select(
            "id",
            change_type.alias("change_type"),
            when(change_type == "update", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            derive_status_or_null(old).alias("old_status"),
            derive_status_or_null(new).alias("new_status"),
        )
    )


def diff_tags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``(id, tag)`` pairs that were added or removed, or whose row count changed."""
    change_type = when(col("n_before") == 0, "added").when(
        col("n_after") == 0, "removed"
    )
    changed = diff_row_counts(before, after, QUESTION_TAG.columns)
    return changed.withColumn("change_type", change_type.otherwise("recounted"))


def tag_key_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return tags whose surrogate key changes on dimension rebuild, with old bridge row counts."""
    old_dim, new_dim = map_concurrently(
        lambda df: assign_tag_keys(tag_members(df)), [before, after]
    )
    combined = union_all(
        [
            old_dim.withColumnsRenamed(
                {"tag_id": "old_tag_id", "n_rows": "n_old_rows"}
            ),
            new_dim.select("tag", col("tag_id").alias("new_tag_id")),
        ]
    )
    key_mapping = combined.groupBy("tag").agg(
        F.max("old_tag_id").alias("old_tag_id"),
        F.max("new_tag_id").alias("new_tag_id"),
        zeroifnull(F.max("n_old_rows")).alias("n_old_rows"),
    )
    return key_mapping.where(~col("old_tag_id").eqNullSafe(col("new_tag_id")))
