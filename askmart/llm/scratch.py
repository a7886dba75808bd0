"""Materialise an operator's intermediate results and clean up their shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from askmart.storage.workspace import materialize, materialize_with_metrics

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the shared directory and return that table.

    The query's shuffle files are never read again, so Spark is configured to delete them eagerly.
    An operator's peak disk usage is then that of its largest phase, not the sum of all phases.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialise_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialised table followed by ``aggregates`` computed in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, *aggregates)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
