"""Helpers for plain Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame backed by the written files."""
    rows.write.parquet(location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
