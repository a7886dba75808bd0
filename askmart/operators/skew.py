"""Detection of hot keys, which have too many rows for one task and need separate handling.

A plain shuffle is best for most keys. Joins and windows therefore split their input:
regular keys are shuffled as usual, and only *hot* keys incur the cost of skew mitigation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping

from askmart.session import get_shuffle_partitions

# A key is hot if its row count exceeds both the average rows per task and this setting.
HOT_ROWS_SETTING = "spark.askmart.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_PROBE_HITS_THRESHOLD = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot ``values`` of a ``column``, which may include null."""

    column: str
    values: frozenset = frozenset()

    def __bool__(self) -> bool:
        return bool(self.values)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        key = col(self.column)
        is_hot = key.isNotNull() & key.isin(sorted(self.values - {None}))
        if None in self.values:
            is_hot |= key.isNull()
        return df.where(~is_hot), df.where(is_hot)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count that a key must exceed to be considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Detect a column's hot keys by sampling. There are always fewer than shuffle partitions.

    Only that column is scanned, and only a small fraction of it is shuffled. The estimate just
    selects between equivalent plans, so a key near the threshold can be classified either way.
    """
    min_rows = get_hot_key_threshold(df.sparkSession)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(_PROBE_HITS_THRESHOLD / min_rows, 1.0)
    counts = (
        df.select(col(column).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .agg(grouping("key").alias("is_total"), count("*").alias("hits"))
        .orderBy(desc("is_total"), desc("hits"))
        .take(1 + n_partitions)
    )
    if not counts:
        return HotKeys(column)
    total, *top_keys = counts
    threshold = max(min_rows * fraction, total.hits / n_partitions)
    return HotKeys(
        column, frozenset(row.key for row in top_keys if row.hits > threshold)
    )
