"""Row numbering and top-N selection without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from askmart.functions.hashing import in_hash_sample
from askmart.session import create_small_dataframe
from askmart.storage.workspace import materialize_and_count

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
# Up to this limit, each task can simply send its local top rows to one final task.
_SMALL_LIMIT = 1_000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows ``start``, ``start + 1``, ... by ``order``, which must have no ties.

    Rows are numbered within each partition of a distributed sort, then offset by the sizes of
    the preceding partitions. The result reads from storage, so it is cheap to reuse.
    """
    partition_id = shiftright(output_col, _ROW_BITS)
    indexed_df, n_after_first_partition = materialize_and_count(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id()),
        partition_id > 0,
    )
    if not n_after_first_partition:
        return indexed_df.withColumn(output_col, col(output_col) + start)
    partition_sizes = sorted(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate((size for _, size in partition_sizes), initial=start)
    shifts = [
        (pid, offset - (pid << _ROW_BITS))
        for (pid, _), offset in zip(partition_sizes, offsets)
    ]
    # One row per partition of the sort.
    shifts_df = create_small_dataframe(
        df.sparkSession, shifts, "_partition bigint, _shift bigint"
    )
    return (
        indexed_df.join(broadcast(shifts_df), partition_id == col("_partition"))
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_partition", "_shift")
    )


def top_n_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by the ``order`` columns, which must be non-null with no ties.

    For a large ``n``, a hash sample estimates a cutoff that selects about ``2 * n`` rows, and only
    those are sorted. The cutoff is verified by a count, so the result is always exact.
    """
    if n <= _SMALL_LIMIT:
        return df.orderBy(*order).limit(n)
    leading_col = order[0]
    sample_df = (
        df.where(in_hash_sample(n // _SMALL_LIMIT, *order))
        .select(leading_col)
        .orderBy(leading_col)
    )
    cutoff = sample_df.offset(2 * _SMALL_LIMIT).first()
    candidates = df if cutoff is None else df.where(col(leading_col) <= cutoff[0])
    if candidates.count() <= n:
        if cutoff is None:
            return df
        candidates = df
    return (
        add_global_row_number(candidates, order, "_place")
        .where(col("_place") < n)
        .drop("_place")
    )
