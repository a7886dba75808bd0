"""Row count and key uniqueness checks that every load must pass."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

ROW_COUNT_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, passed boolean"
)
UNIQUENESS_REPORT_SCHEMA = "table_name string, column_name string, n_rows bigint, n_distinct bigint, passed boolean"


class RowCountCheck(NamedTuple):
    """Row counts before and after a step that must preserve all rows."""

    table_name: str
    rows_before: int
    rows_after: int

    @property
    def passed(self) -> bool:
        return self.rows_before == self.rows_after

    def __str__(self) -> str:
        return f"{self.table_name} had {self.rows_before} rows and now has {self.rows_after}"


class UniquenessCheck(NamedTuple):
    """Row count and distinct count for columns that must form a unique key."""

    table_name: str
    column_name: str
    n_rows: int
    n_distinct: int

    @property
    def passed(self) -> bool:
        return self.n_rows == self.n_distinct

    def __str__(self) -> str:
        return (
            f"{self.table_name}.{self.column_name} has {self.n_distinct} distinct values "
            f"in {self.n_rows} rows"
        )


Check = RowCountCheck | UniquenessCheck


class CheckFailed(ValueError):
    """Raised when any check fails. ``checks`` holds all results, including those that passed."""

    def __init__(self, checks: list[Check]):
        super().__init__("; ".join(str(check) for check in checks if not check.passed))
        self.checks = checks


def check_unique(table_name: str, df: DataFrame, *key_columns: str) -> UniquenessCheck:
    """Check for duplicate keys. Nulls compare equal, so one null passes and two fail."""
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("_n_rows"))
    totals = key_counts.agg(zeroifnull(F.sum("_n_rows")), count("*")).first()
    return UniquenessCheck(table_name, ",".join(key_columns), *totals)


def require_checks_passed(checks: Iterable[Check]) -> list[Check]:
    """Return the checks if all passed, else raise ``CheckFailed`` listing each failure."""
    checks = list(checks)
    if not all(check.passed for check in checks):
        raise CheckFailed(checks)
    return checks
