"""Merge-on-read Parquet tables with atomic multi-table commits.

Plain Parquet has no ``MERGE``, and rewriting a large table for a few changed rows is wasteful.
Instead, each write goes to a new directory, and a commit is one journal record listing every
table's directories. Output from a run that fails before committing is never listed, so it is never
read. A merge writes only the changed rows, and readers filter out older rows with the same keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from askmart.session import create_small_dataframe
from askmart.storage.files import Journal

DELETED = "_deleted"
_WRITE_NO = "_write_no"
_HIDES_OLDER = "_hides_older"

# Compact a table's deltas once it has more than MAX_FOLDERS directories. Rewrite the whole table
# only if the deltas have reached REWRITE_SHARE of the base (first) directory's row count.
MAX_FOLDERS = 24
REWRITE_SHARE = 0.25


@dataclass
class _TableMetadata:
    """Table metadata stored in a commit. Each ``folders`` entry has name, n_rows and merged."""

    schema: str
    key: list[str] = field(default_factory=list)
    folders: list[dict] = field(default_factory=list)
    n_writes: int = 0


class TableStore:
    """A snapshot of the latest commit at a location, plus this instance's uncommitted writes.

    Different tables may be written from different threads. Commits use optimistic concurrency: if
    two stores are opened at the same commit, only the first to commit succeeds.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = location.rstrip("/")
        self._journal = Journal(spark, f"{self._location}/_commits")
        self.n_commits = self._journal.last_number()
        record = self._journal.read(self.n_commits) or {"tables": {}, "notes": {}}
        self.notes: dict = record["notes"]
        self._tables = {
            name: _TableMetadata(**table) for name, table in record["tables"].items()
        }

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(
        self, name: str, only: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return a snapshot of the table's current rows, unaffected by later writes.

        ``only`` filters the stored rows before the merge-on-read join, so excluded rows are never
        shuffled. It must keep either all versions of a key or none.
        """
        table = self._tables[name]
        rows = only(self._scan(name, table.folders))
        # Skip the base directory, which has no older rows to supersede.
        merge_folders = [folder for folder in table.folders[1:] if folder["merged"]]
        if merge_folders:
            changes = only(self._scan(name, merge_folders).where(col(_HIDES_OLDER)))
            join_conditions = [
                expr(f"older.`{column}` <=> newer.`{column}`") for column in table.key
            ]
            join_conditions.append(expr(f"older.{_WRITE_NO} < newer.{_WRITE_NO}"))
            rows = rows.alias("older").join(
                changes.alias("newer"), join_conditions, "left_anti"
            )
        return rows.where(~col(DELETED)).drop(DELETED, _WRITE_NO, _HIDES_OLDER)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table from a DDL schema string."""
        self._tables[name] = _TableMetadata(schema)

    def replace(self, name: str, rows: DataFrame) -> int:
        """Create or overwrite the table and return the number of rows written."""
        table = _TableMetadata(
            ", ".join(f"`{column}` {sql_type}" for column, sql_type in rows.dtypes)
        )
        table.folders.append(self._write(name, table, rows, merged=False))
        self._tables[name] = table
        return table.folders[0]["n_rows"]

    def append(self, name: str, rows: DataFrame) -> int:
        """Append to the table, creating it if needed, and return the number of rows written."""
        return (
            self._add(name, rows, merged=False)
            if self.has(name)
            else self.replace(name, rows)
        )

    def merge(self, name: str, changes: DataFrame, key: Sequence[str]) -> int:
        """Upsert changes, replacing all rows with a matching key, and return the change count.

        ``changes`` must be unique by key, and a table must always use the same merge key. A change
        with ``DELETED`` set to true is a tombstone: it deletes rows and needs no non-key values.
        """
        self._tables[name].key = list(key)
        return self._add(name, changes, merged=True)

    def delete(self, name: str, keys: DataFrame) -> int:
        """Delete all rows matching ``keys``, which must be distinct, and return the key count."""
        return self.merge(name, keys.withColumn(DELETED, lit(True)), keys.columns)

    def commit(self, **notes: int | str) -> None:
        """Commit all pending writes atomically, storing ``notes`` as commit metadata."""
        for name, table in list(self._tables.items()):
            if len(table.folders) > MAX_FOLDERS:
                self._compact(name, table)
        self.notes.update(notes)
        tables = {name: asdict(table) for name, table in self._tables.items()}
        self._journal.write(self.n_commits + 1, {"tables": tables, "notes": self.notes})
        self.n_commits += 1

    def live_folders(self) -> list[str]:
        """Return the data directories in use. Others can be vacuumed once their readers finish."""
        return [
            f"{self._location}/{name}/{folder['name']}"
            for name, table in self._tables.items()
            for folder in table.folders
        ]

    def _add(self, name: str, rows: DataFrame, merged: bool) -> int:
        table = self._tables[name]
        folder = self._write(name, table, rows, merged)
        if folder["n_rows"]:
            table.folders.append(folder)
        return folder["n_rows"]

    def _write(
        self, name: str, table: _TableMetadata, rows: DataFrame, merged: bool
    ) -> dict:
        table.n_writes += 1
        metadata_columns = {_WRITE_NO: lit(table.n_writes), _HIDES_OLDER: lit(merged)}
        metadata_columns[DELETED] = (
            col(DELETED) if DELETED in rows.columns else lit(False)
        )
        return self._new_folder(name, rows.withColumns(metadata_columns), merged)

    def _new_folder(self, name: str, rows: DataFrame, merged: bool) -> dict:
        folder = uuid.uuid4().hex
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("n_rows"))
        observed_df.write.parquet(f"{self._location}/{name}/{folder}")
        return {"name": folder, "n_rows": observation.get["n_rows"], "merged": merged}

    def _scan(self, name: str, folders: list[dict]) -> DataFrame:
        metadata_schema = f"{DELETED} boolean, {_WRITE_NO} int, {_HIDES_OLDER} boolean"
        schema = f"{self._tables[name].schema}, {metadata_schema}"
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        locations = [f"{self._location}/{name}/{folder['name']}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*locations)

    def _compact(self, name: str, table: _TableMetadata) -> None:
        base, *deltas = table.folders
        if sum(folder["n_rows"] for folder in deltas) >= REWRITE_SHARE * base["n_rows"]:
            self.replace(name, self.read(name))
        else:
            merged = any(folder["merged"] for folder in deltas)
            table.folders = [
                base,
                self._new_folder(name, self._scan(name, deltas), merged),
            ]
