"""Pruning helpers that make micro-batch cost scale with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, timestamp_micros, unix_micros

from askmart.operators.joins import fits_broadcast, null_safe_join


def min_timestamp_literal(batch: DataFrame, column: str) -> Column:
    """Return the batch's minimum timestamp as a literal, so filters can skip older files."""
    micros = batch.agg(F.min(unix_micros(column))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def make_batch_key_filter(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the batch's keys using a semi join.

    If the keys are small enough to broadcast, the table is scanned but not shuffled.
    """
    keys = batch.select(key)
    # Sizing the keys before deduplication overestimates them, but avoids a shuffle.
    distinct_keys = (
        broadcast(keys.distinct()) if fits_broadcast(keys) else keys.distinct()
    )
    return lambda df: null_safe_join(df, distinct_keys, [key], "left_semi")
