"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    substring,
    transform,
    unhex,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into words without normalising them. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns without later filters or projections re-evaluating it."""
    return inline(array(struct))


def alias_passthrough_columns(df: DataFrame, *input_columns: str) -> DataFrame:
    """Alias all columns except ``input_columns`` to avoid collisions with an operator's columns."""
    return df.toDF(
        *[_passthrough_alias(df, name, input_columns) for name in df.columns]
    )


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo passthrough aliasing and select the original columns, then ``result_columns``."""
    current_columns = df.columns
    restored_columns = [
        col(
            alias
            if (alias := _passthrough_alias(original_df, name)) in current_columns
            else name
        ).alias(name)
        for name in original_df.columns
        if name.lower() not in result_columns
    ]
    return df.select(*restored_columns, *result_columns)


def _passthrough_alias(
    df: DataFrame, name: str, input_columns: tuple[str, ...] = ()
) -> str:
    return (
        name if name.lower() in input_columns else f"_stowed_{df.columns.index(name)}"
    )
