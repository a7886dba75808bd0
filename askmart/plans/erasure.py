"""Erasure of owners from stored tables, so that no data file still contains their ids.

Versioned tables retain deleted data, so these are plain Parquet folders. Each is first written
without the owners to a staging copy, and then overwritten from that copy. A journal records which
of the two is complete, so an interrupted erasure can be finished by running it again. Every
erasure also overwrites the staging copy, so it never retains an erased owner either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from askmart.model.star import recompute_hash_key
from askmart.operators.joins import join_dimension
from askmart.operators.rows import union_all
from askmart.schemas import FACT_QUESTION
from askmart.session import map_concurrently
from askmart.storage.files import Folder, Journal
from askmart.storage.parquet_files import replace_parquet

QUESTION_HISTORY = "question_history"
OWNER_SUMMARY = "owner_summary"
OWNER_SESSIONS = "owner_sessions"

# Erasure sets the owner id to null in question-level rows and deletes owner-level rows.
QUESTION_TABLES = (FACT_QUESTION, QUESTION_HISTORY)
OWNER_TABLES = (*QUESTION_TABLES, OWNER_SUMMARY, OWNER_SESSIONS)

_OWNER = "owner_user_id"


class OwnerTables:
    """The ``OWNER_TABLES`` under one location, each in a Parquet folder named after the table."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = Folder(spark, location)

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if an erasure was interrupted while replacing it."""
        return self._root.has(f"{table}/_SUCCESS") or self._progress(table)["replacing"]

    def create(self, table: str, rows: DataFrame) -> None:
        """Write the initial contents of a table."""
        replace_parquet(rows, self._root.child(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, raising ``RuntimeError`` if an erasure has not finished replacing it."""
        if self._progress(table)["replacing"]:
            raise RuntimeError(f"an erasure of {table} has not finished; run it again")
        return self._spark.read.parquet(self._root.child(table))

    def erase(self, requests: DataFrame) -> None:
        """Erase every owner listed in ``requests``. Tables with no matching rows are unchanged."""
        owners = (
            requests.select(_OWNER).dropna().distinct().withColumn("_erased", lit(True))
        )
        map_concurrently(lambda table: self._erase_from(table, owners), OWNER_TABLES)

    def rows_per_owner(self) -> DataFrame:
        """Count rows per table and owner. The null owner also reports the rows nulled by erasures."""
        return union_all(
            self.read(table)
            .groupBy(lit(table).alias("table_name"), _OWNER)
            .agg(count("*").alias("n_rows"))
            .withColumn(
                "n_erased",
                isnull(_OWNER).cast("bigint") * self._progress(table)["n_erased"],
            )
            for table in OWNER_TABLES
        )

    def _erase_from(self, table: str, owners: DataFrame) -> None:
        self._finish_replacing(table)
        stored_df = self.read(table)
        observation = Observation()
        is_erased = isnotnull("_erased")
        df = join_dimension(stored_df, owners, _OWNER)
        df = df.observe(observation, count_if(is_erased).alias("n"))
        if table in QUESTION_TABLES:
            df = df.withColumn(_OWNER, when(~is_erased, col(_OWNER)))
        else:
            df = df.where(~is_erased)
        if table == FACT_QUESTION:
            df = recompute_hash_key(df)
        replace_parquet(df.select(stored_df.columns), self._working_copy(table))
        if observation.get["n"]:
            n_erased = self._progress(table)["n_erased"] + observation.get["n"]
            self._journal(table).append({"replacing": True, "n_erased": n_erased})
            self._finish_replacing(table)

    def _finish_replacing(self, table: str) -> None:
        progress = self._progress(table)
        if progress["replacing"]:
            staged_df = self._spark.read.parquet(self._working_copy(table))
            replace_parquet(staged_df, self._root.child(table))
            self._journal(table).append(progress | {"replacing": False})

    def _working_copy(self, table: str) -> str:
        return self._root.child(f"_erasure/{table}/rows")

    def _journal(self, table: str) -> Journal:
        return Journal(self._spark, self._root.child(f"_erasure/{table}/journal"))

    def _progress(self, table: str) -> dict:
        return self._journal(table).latest() or {"replacing": False, "n_erased": 0}
