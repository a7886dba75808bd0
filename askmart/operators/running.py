"""Per-key running aggregates that distribute a hot key across many tasks.

A regular window sends all rows of a key to one task, which is fine for most keys. The rows of
*hot* keys are instead range-partitioned by (key, order) into slices of similar size, and the window
runs within each slice. The partial results are combined using one summary row per slice and key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from askmart.operators.joins import null_safe_join
from askmart.operators.skew import HotKeys, find_hot_keys, get_hot_key_threshold
from askmart.storage.workspace import materialize, materialize_and_count

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding, following or all rows of a key. Nulls are ignored."""

    kind: Literal["sum", "min", "nearest"]
    side: Literal["before", "after", "all"]
    value: Column | str

    def over(
        self, value: Column | str, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return this aggregate of ``value`` as a window expression."""
        window = Window.partitionBy(*keys)
        if self.side != "all":
            direction = asc if self.side == "before" else desc
            window = window.orderBy(*map(direction, order))
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        if self.kind == "nearest":
            return last(value, ignorenulls=True).over(window)
        return (F.sum if self.kind == "sum" else F.min)(value).over(window)

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a whole slice contributes to other slices."""
        if self.kind == "nearest":
            sort_key = when(isnotnull(self.value), struct(*order))
            return (max_by if self.side == "before" else min_by)(self.value, sort_key)
        return (F.sum if self.kind == "sum" else F.min)(self.value)

    def combine(self, local: Column, carryover: Column) -> Column:
        """Merge the aggregate within a row's slice with the carryover across slices."""
        if self.side == "all":
            return coalesce(carryover, local)
        if self.kind == "sum":
            return zeroifnull(local) + zeroifnull(carryover)
        return (least if self.kind == "min" else coalesce)(local, carryover)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate("nearest", "before", value)


def next_non_null(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the first non-null value after the current row."""
    return RunningAggregate("nearest", "after", value)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum over preceding rows (0 for the first row)."""
    return RunningAggregate("sum", "before", value)


def sum_over_key(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum over all rows with the same key."""
    return RunningAggregate("sum", "all", value)


def min_after(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the minimum over following rows (null for the last row)."""
    return RunningAggregate("min", "after", value)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and computed in ascending ``order``.

    ``order`` must be unique within each key. Null keys form a group like any other. Pass
    ``hot_keys`` for one of the key columns if they can be detected at the source. Otherwise the
    rows are materialized and the first key column is sampled for hot keys.
    """
    if hot_keys is None:
        rows, n_rows = materialize_and_count(rows)
        is_large = n_rows > get_hot_key_threshold(rows.sparkSession)
        hot_keys = find_hot_keys(rows, keys[0]) if is_large else HotKeys(keys[0])
    window_exprs = {
        name: measure.combine(measure.over(measure.value, keys, order), lit(None))
        for name, measure in measures.items()
    }
    if not hot_keys:
        return rows.withColumns(window_exprs)
    regular_df, hot_df = hot_keys.split(rows)
    hot_result = _compute_running_by_slice(hot_df, keys, order, measures)
    return regular_df.withColumns(window_exprs).unionByName(hot_result)


def add_slice_carryover(
    rows: DataFrame,
    slices: DataFrame,
    slice_keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine the slice-local measures in ``rows`` with their carryover, joined on ``slice_keys``.

    ``slices`` has a bounded number of rows: one per slice, holding the cross-slice measures.
    """
    carryover_df = slices.select(*slice_keys, struct(*measures).alias("_carried"))
    combined_exprs = {
        name: measure.combine(col(name), col(f"_carried.{name}"))
        for name, measure in measures.items()
    }
    return (
        null_safe_join(rows, broadcast(carryover_df), slice_keys)
        .withColumns(combined_exprs)
        .drop("_carried")
    )


def _compute_running_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers below the same slices.
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )
    slice_keys = [_SLICE, *keys]
    local_exprs = {}
    partial_aggs = []
    carryover_exprs = {}
    for name, measure in measures.items():
        local_exprs[name] = measure.over(measure.value, slice_keys, order)
        partial_aggs.append(measure.of_slice(order).alias(name))
        carryover_exprs[name] = measure.over(name, keys, [_SLICE])
    # Slices are ranges, so there are fewer summary rows than slices plus hot keys.
    slices = (
        sliced_df.groupBy(*slice_keys).agg(*partial_aggs).withColumns(carryover_exprs)
    )
    return add_slice_carryover(
        sliced_df.withColumns(local_exprs), slices, slice_keys, measures
    ).drop(_SLICE)
