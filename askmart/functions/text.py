"""String expressions for null tokens and number formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, when

# Strings that pandas parses as missing values by default.
PANDAS_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_token(column: Column, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of the tokens with null."""
    return when(~column.isin(*tokens), column)


def format_six_decimals(column: str) -> Column:
    """Format a double to six decimal places with half-even rounding, preserving nulls."""
    # The JVM prints only 17 significant digits, so the high bits are added as an exact decimal.
    base = 2**32
    low = col(column) % base
    high = ((col(column) - low) / base).cast("bigint").cast("decimal(19, 0)") * base
    rounded = call_function("format_number", low, lit("0.000000")).cast(
        "decimal(16, 6)"
    )
    return (high + rounded).cast("string")
