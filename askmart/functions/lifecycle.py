"""Question lifecycle statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

OPEN = "Open"
CLOSED = "Closed"
DELETED = "Deleted"
STATUSES = [OPEN, CLOSED, DELETED]


def derive_status(
    closed_at: Column | str = "closed_date", deleted_at: Column | str = "deletion_date"
) -> Column:
    """Return Closed, Deleted or Open. Closed takes precedence over Deleted."""
    return (
        when(isnotnull(closed_at), CLOSED)
        .when(isnotnull(deleted_at), DELETED)
        .otherwise(OPEN)
    )
