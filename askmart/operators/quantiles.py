"""Exact quantiles from distributed histograms of a ``value`` column.

Spark's ``percentile`` collects all distinct values of a group in one task. Here each histogram
bin is a row that records the range of ranks it covers in the sorted group, and a quantile is a
regular aggregate over those rows. In a *ranked* histogram, ``n`` is the bin's count, ``n_below``
the count of smaller values for the same key and ``n_total`` the key's total count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
)

from askmart.operators.running import (
    RunningAggregate,
    add_slice_carryover,
    sum_before,
    sum_over_key,
    with_running_aggregates,
)
from askmart.operators.skew import HotKeys, get_hot_key_threshold
from askmart.storage.workspace import materialize_with_metrics

# Each coarse bin is 0.1% wider than the last, so fewer than 90,000 cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 1000

_RANK_MEASURES = {"n_below": sum_before("n"), "n_total": sum_over_key("n")}


def ranked_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ranked histogram with one bin per distinct non-null value, for any number of keys."""
    counts = (
        df.where(isnotnull("value")).groupBy(*keys, "value").agg(count("*").alias("n"))
    )
    return with_running_aggregates(counts, keys, ["value"], **_RANK_MEASURES)


def quantile_histogram(
    df: DataFrame,
    key: str,
    shares: Iterable[float],
    *aggregates: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Build a ranked ``adaptive_histogram`` just fine enough for the quantiles at ``shares``."""
    refine_sql = " OR ".join(
        _contains_quantile_sql(rounding, share)
        for share in shares
        for rounding in ("floor", "ceil")
    )
    non_null_df = df.where(isnotnull("value"))
    return adaptive_histogram(
        non_null_df, key, aggregates, _RANK_MEASURES | measures, expr(refine_sql)
    )


def adaptive_histogram(
    df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    measures: Mapping[str, RunningAggregate],
    needs_detail: Column,
) -> DataFrame:
    """Build a histogram for a few very large groups in two scans, without shuffling their values.

    The first scan counts values in coarse log-scale bins. The second refines only the bins that
    match ``needs_detail`` into one bin per distinct value. Each bin has its minimum (``value``),
    maximum (``highest``), row count (``n``), the ``aggregates`` and the running ``measures``.
    """
    magnitude = log1p(F.abs(col("value").cast("double"))) * _BINS_PER_LOG_UNIT
    df = df.withColumn("cell", floor(signum("value") * magnitude))
    bounds = [F.min("value").alias("value"), F.max("value").alias("highest")]
    bin_aggs = [*bounds, count("*").alias("n"), *aggregates]
    bin_keys = ["cell", key]

    coarse = df.groupBy(bin_keys).agg(*bin_aggs)
    coarse = with_running_aggregates(coarse, [key], ["value"], HotKeys(key), **measures)
    should_refine = coalesce(needs_detail & (col("value") < col("highest")), lit(False))
    coarse, max_refined_rows = materialize_with_metrics(
        coarse.withColumn("zoomed", should_refine), expr("max(if(zoomed, n, 0))")
    )

    # Safe to broadcast: the log scale bounds the number of bins per key, regardless of row count.
    bins_to_refine = coarse.where("zoomed")
    rows_to_refine = df.join(broadcast(bins_to_refine), bin_keys, "left_semi")
    fine = (
        rows_to_refine.groupBy(*bin_keys, col("value").alias("bin"))
        .agg(*bin_aggs)
        .drop("bin")
    )
    hot_keys = (
        None
        if (max_refined_rows or 0) > get_hot_key_threshold(df.sparkSession)
        else HotKeys("cell")
    )
    fine = add_slice_carryover(
        with_running_aggregates(fine, bin_keys, ["value"], hot_keys, **measures),
        bins_to_refine,
        bin_keys,
        measures,
    )
    return fine.unionByName(coarse.where("NOT zoomed").drop("zoomed"))


def quantile(share: float) -> Column:
    """Aggregate a ranked histogram to a quantile, interpolated at ``(n_total - 1) * share``."""
    lower, upper = (
        f"max(value) FILTER (WHERE {_contains_quantile_sql(rounding, share)})"
        for rounding in ("floor", "ceil")
    )
    return expr(
        f"{lower} + ({upper} - {lower}) * max({_quantile_position_sql(share)} % 1)"
    )


def _quantile_position_sql(share: float) -> str:
    return f"(n_total - 1) * {share}D"


def _contains_quantile_sql(rounding: str, share: float) -> str:
    """Build a SQL predicate for whether a bin contains a quantile's position after ``rounding``."""
    return f"{rounding}({_quantile_position_sql(share)}) BETWEEN n_below AND n_below + n - 1"
