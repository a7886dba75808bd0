"""Operators that union, unpivot, repartition or replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from askmart.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_aggregates(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def unpivot_columns(
    columns: Mapping[str | int, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator that unpivots ``columns`` to ``(label_col, value_col)`` rows in one scan."""
    entries = [
        struct(lit(label).alias(label_col), columns[label].alias(value_col))
        for label in columns
    ]
    return inline(array(*entries))


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, ahead of a step with high fan-out.

    The partition count is explicit because Spark would coalesce partitions that are still small.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks that are distributed across tasks before being exploded.
    """
    count = col(count_col)
    chunks = df.where(count > 0).withColumn(
        "_start", explode(sequence(lit(0), count - 1, lit(chunk)))
    )
    copy_indices = sequence(lit(1), least(count - col("_start"), lit(chunk)))
    exploded_df = repartition_by_hash(chunks, *chunks.columns).withColumn(
        "_copy", explode(copy_indices)
    )
    return exploded_df.drop(count_col, "_start", "_copy")
