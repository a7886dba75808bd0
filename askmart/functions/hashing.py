"""Hash expressions for row fingerprints, set digests and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, isnull, lit, pmod, struct, xxhash64


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a deterministic, non-null 64-bit hash of the columns.

    ``xxhash64`` skips nulls, which would make ``(x, null)`` and ``(null, x)`` collide, so each
    value is preceded by its null flag.
    """
    return xxhash64(*[part for name in columns for part in (isnull(name), name)])


def set_digest(column: Column | str) -> Column:
    """Aggregate a group's values, which must be distinct, into an order-independent 128-bit digest.

    This allows sets of any size to be compared without collecting them.
    """
    return struct(
        bit_xor(xxhash64(lit(1), column)).alias("high"),
        bit_xor(xxhash64(lit(2), column)).alias("low"),
    )


def in_hash_sample(n: int, *columns: Column | str) -> Column:
    """Return a predicate for a deterministic, uniform ``1 / n`` sample of the column values."""
    return pmod(xxhash64(*columns), lit(n)) == 0
