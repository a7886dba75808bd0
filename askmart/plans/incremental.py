"""Incremental loading of a stored star schema from a full extract, writing only the changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from askmart.model import star
from askmart.model.changes import diff_row_counts
from askmart.operators.joins import null_safe_join
from askmart.operators.rows import repeat_rows, union_all
from askmart.quality.checks import RowCountCheck, check_unique, require_checks_passed
from askmart.schemas import (
    DIM_DATE,
    DIM_TAG,
    FACT_QUESTION,
    FACT_QUESTION_TAG,
    QUESTION,
    QUESTION_TAG,
    STAR_TABLES,
)
from askmart.session import map_concurrently, create_small_dataframe, run_concurrently
from askmart.storage.store import DELETED, TableStore
from askmart.storage.workspace import materialize

_BRIDGE_COLUMNS = ["question_id", "hash_key", "tag_id"]
_LAST_LOAD_KEY = "last_load_of_{}"
_REPORT_SCHEMA = "table_name string, n_inserted bigint, n_updated bigint, n_deleted bigint, n_rows bigint"


class TableChange(NamedTuple):
    """Counts of the rows that a load inserted, updated and deleted in one table."""

    n_inserted: int
    n_updated: int = 0
    n_deleted: int = 0


class StarLoad:
    """One load of a full extract into the star schema at ``location``, which may be empty.

    Each step stages its changes and validates the resulting table. ``commit`` publishes all
    changes atomically, so an interrupted load can safely be rerun. Every row has the ``load_no``
    that wrote it; load numbers are tracked per table and advance only when that table changes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.store = TableStore(spark, location)
        self._load_nos = {
            table: _last_load_no(self.store, table) + 1 for table in STAR_TABLES
        }
        self.changes: dict[str, TableChange] = {}
        self._n_rows: dict[str, int] = {}

    def apply(
        self,
        questions: DataFrame,
        tag_rows: DataFrame,
        order: Sequence[str] = star.FILE_ORDER,
        tables: Sequence[str] = STAR_TABLES,
    ) -> StarLoad:
        """Append to or merge into ``tables``. Loading the bridge also loads the tag dimension."""
        steps = {
            DIM_DATE: lambda: self.extend_dates(questions),
            DIM_TAG: lambda: self.extend_tags(tag_rows, order),
            FACT_QUESTION: lambda: self.merge_questions(questions),
            FACT_QUESTION_TAG: lambda: self.extend_tags(tag_rows, order).merge_tag_rows(
                tag_rows
            ),
        }
        if FACT_QUESTION_TAG in tables:
            del steps[DIM_TAG]
        run_concurrently(*[step for table, step in steps.items() if table in tables])
        return self

    def commit(self) -> TableStore:
        """Publish the load to readers. Nothing is recorded for unchanged existing tables."""
        load_numbers = {
            _LAST_LOAD_KEY.format(table): self._load_nos[table]
            for table, change in self.changes.items()
            if any(change) or self._load_nos[table] == 1
        }
        if load_numbers:
            self.store.commit(**load_numbers)
        return self.store

    def report(self) -> DataFrame:
        """Return the change counts and validated row count for each table the load processed."""
        processed_tables = [table for table in STAR_TABLES if table in self.changes]
        rows = [
            (table, *self.changes[table], self._n_rows[table])
            for table in processed_tables
        ]
        return create_small_dataframe(self.store.spark, rows, _REPORT_SCHEMA)

    def extend_dates(self, questions: DataFrame) -> StarLoad:
        """Append missing dates to the date dimension."""
        dates = star.dim_date(questions)
        if self.store.has(DIM_DATE):
            dates = dates.join(self.store.read(DIM_DATE), "date", "left_anti")
        return self._extend(DIM_DATE, dates, keys=["date"])

    def extend_tags(
        self, tag_rows: DataFrame, order: Sequence[str] = star.FILE_ORDER
    ) -> StarLoad:
        """Append missing tags to the tag dimension. Existing surrogate keys never change."""
        if self.store.has(DIM_TAG):
            new_tags = star.build_new_tag_rows(
                self.store.read(DIM_TAG), tag_rows, order
            )
        else:
            new_tags = star.dim_tag(tag_rows, order)
        return self._extend(DIM_TAG, new_tags, keys=["tag", "tag_id"])

    def merge_questions(self, questions: DataFrame) -> StarLoad:
        """Upsert questions that are new or whose hash changed; delete those not in the extract."""
        fact = star.fact_question(star.fingerprinted(questions, QUESTION))
        fact = self._numbered(FACT_QUESTION, fact).withColumn("action", lit("inserted"))
        if self.store.has(FACT_QUESTION):
            change = self._merge_fact(fact)
        else:
            change = TableChange(self.store.replace(FACT_QUESTION, fact))
        return self._merged(FACT_QUESTION, change, questions)

    def merge_tag_rows(self, tag_rows: DataFrame) -> StarLoad:
        """Insert and delete bridge rows, counting each duplicate. Call ``extend_tags`` first."""
        hashed_df = star.fingerprinted(tag_rows, QUESTION_TAG)
        bridge = star.fact_question_tag(hashed_df, self.store.read(DIM_TAG))
        if self.store.has(FACT_QUESTION_TAG):
            change = self._merge_bridge(bridge)
        else:
            initial_load = self._numbered(FACT_QUESTION_TAG, bridge)
            change = TableChange(self.store.replace(FACT_QUESTION_TAG, initial_load))
        return self._merged(FACT_QUESTION_TAG, change, tag_rows)

    def _numbered(self, table: str, df: DataFrame) -> DataFrame:
        return df.withColumn("load_no", lit(self._load_nos[table]))

    def _extend(self, table: str, new_rows: DataFrame, keys: list[str]) -> StarLoad:
        self.changes[table] = TableChange(
            self.store.append(table, self._numbered(table, new_rows))
        )
        dimension = self.store.read(table)
        checks = require_checks_passed(
            map_concurrently(lambda key: check_unique(table, dimension, key), keys)
        )
        self._n_rows[table] = checks[0].n_rows
        return self

    def _merged(
        self, table: str, change: TableChange, source_df: DataFrame
    ) -> StarLoad:
        self.changes[table] = change
        n_source_rows, self._n_rows[table] = run_concurrently(
            source_df.count, self.store.read(table).count
        )
        require_checks_passed(
            [RowCountCheck(table, n_source_rows, self._n_rows[table])]
        )
        return self

    def _merge_fact(self, fact: DataFrame) -> TableChange:
        stored_df = self.store.read(FACT_QUESTION).select(
            "id", col("hash_key").alias("stored_key")
        )
        action = (
            when(isnull("stored_key"), "inserted")
            .when(isnull("hash_key"), "deleted")
            .when(col("hash_key") != col("stored_key"), "updated")
        )
        changes = (
            fact.join(stored_df, "id", "full")
            .withColumns({"action": action, DELETED: isnull("hash_key")})
            .where(isnotnull("action"))
            .drop("stored_key")
        )
        observation = Observation()
        action_counts = [
            count_if(col("action") == name).alias(f"n_{name}")
            for name in ("inserted", "updated", "deleted")
        ]
        self.store.merge(
            FACT_QUESTION, changes.observe(observation, *action_counts), ["id"]
        )
        return TableChange(**observation.get)

    def _merge_bridge(self, bridge: DataFrame) -> TableChange:
        stored_df = self.store.read(FACT_QUESTION_TAG)
        diff_df = materialize(diff_row_counts(stored_df, bridge, _BRIDGE_COLUMNS))
        count_delta = col("n_after") - col("n_before")
        n_inserted, n_deleted = diff_df.agg(
            *[
                zeroifnull(F.sum(greatest(delta, lit(0))))
                for delta in (count_delta, -count_delta)
            ]
        ).first()

        # Duplicates are indistinguishable, so when a count drops, delete all and reinsert the oldest.
        decreased_df = diff_df.where(count_delta < 0)
        oldest_first = Window.partitionBy(*_BRIDGE_COLUMNS).orderBy("load_no")
        n_excess = greatest(F.sum("count").over(oldest_first) - col("n_after"), lit(0))
        retained_df = (
            null_safe_join(stored_df, decreased_df, _BRIDGE_COLUMNS, "inner")
            .groupBy(*_BRIDGE_COLUMNS, "load_no", "n_after")
            .count()
            .select(
                *_BRIDGE_COLUMNS, "load_no", (col("count") - n_excess).alias("copies")
            )
        )
        inserts_df = diff_df.select(*_BRIDGE_COLUMNS, count_delta.alias("copies"))
        inserts_df = self._numbered(FACT_QUESTION_TAG, inserts_df)
        self.store.delete(FACT_QUESTION_TAG, decreased_df.select(*_BRIDGE_COLUMNS))
        self.store.append(
            FACT_QUESTION_TAG,
            repeat_rows(union_all([retained_df, inserts_df]), "copies"),
        )
        return TableChange(n_inserted, 0, n_deleted)


def questions_with_last_action(store: TableStore) -> DataFrame:
    """Return the question fact table with each row's action in the latest merge as ``last_action``."""
    is_latest = _is_from_latest_merge(store, FACT_QUESTION)
    last_action = when(is_latest, col("action")).otherwise("unchanged")
    fact = store.read(FACT_QUESTION).withColumn("last_action", last_action)
    return fact.drop("load_no", "action")


def classify_tag_changes(store: TableStore, tag_rows: DataFrame) -> DataFrame:
    """Classify each stored tag as new, kept or retired, given the latest merge's ``tag_rows``."""
    active_tags = tag_rows.select("tag").distinct().withColumn("in_use", lit(True))
    status = when(_is_from_latest_merge(store, DIM_TAG), "new").when(
        col("in_use"), "kept"
    )
    joined = null_safe_join(store.read(DIM_TAG), active_tags, ["tag"])
    return joined.select("tag_id", "tag", status.otherwise("retired").alias("presence"))


def _is_from_latest_merge(store: TableStore, table: str) -> Column:
    """Return a predicate for rows written by the table's latest load, excluding the initial load."""
    return (col("load_no") == _last_load_no(store, table)) & (col("load_no") > 1)


def _last_load_no(store: TableStore, table: str) -> int:
    return (
        store.notes.get(_LAST_LOAD_KEY.format(table), store.n_commits)
        if store.has(table)
        else 0
    )
