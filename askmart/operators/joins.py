"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)

from askmart.operators.rows import repartition_by_hash
from askmart.operators.skew import HotKeys, find_hot_keys

# A table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES_SETTING = "spark.askmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` to ``right`` on shared key columns, using null-safe equality.

    A null-safe join shuffles on derived keys and never shares a stage with an aggregation
    before or after it. Adaptive query execution (AQE) can therefore always split a skewed
    partition, which it won't do for a plain join adjacent to a ``groupBy`` on the same key.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two large DataFrames on a non-null key that may be skewed in ``left``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Rows with hot keys are not
    shuffled; the few matching rows of ``right`` are broadcast instead.
    """
    return _join_with_hot_key_split(left, right, find_hot_keys(left, key), how)


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a stored dimension table, using null-safe equality.

    The dimension is broadcast if it fits. Otherwise only its rows with hot or null keys are.
    """
    if fits_broadcast(dimension):
        return null_safe_join(df, broadcast(dimension), [key], how)
    hot_or_null_keys = HotKeys(key, find_hot_keys(df, key).values | {None})
    return _join_with_hot_key_split(df, dimension, hot_or_null_keys, how)


def salted_join(
    df: DataFrame, replicated_df: DataFrame, key: str, n_salts: int = 32
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key to spread it over ``n_salts`` tasks.

    AQE detects skew by input size, so it misses a key with a small input and a large output.
    """
    join_keys = [key, "_salt"]
    left = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(n_salts)))
    right = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return (
        repartition_by_hash(left, *join_keys)
        .join(repartition_by_hash(right, *join_keys), join_keys)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame with a flat schema and return whether it is small enough to broadcast."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    for name, sql_type in df.dtypes:
        if sql_type == "string":
            row_bytes += zeroifnull(octet_length(name))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def _join_with_hot_key_split(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    if not hot_keys:
        return left.join(right, hot_keys.column, how)
    regular_left, hot_left = hot_keys.split(left)
    regular_right, hot_right = hot_keys.split(right)
    return regular_left.join(regular_right, hot_keys.column, how).unionByName(
        null_safe_join(hot_left, broadcast_if_small(hot_right), [hot_keys.column], how)
    )
