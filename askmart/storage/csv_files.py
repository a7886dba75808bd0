"""Read and write CSV directories in a portable format that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StringType, StructType

from askmart.functions.text import PANDAS_NULL_TOKENS, null_if_token

# Multiline CSV files are not splittable, so cap their size.
RECORDS_PER_FILE = 5_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Patterns for numeric type inference, ordered from the narrowest type to the widest.
_NUMBER_PATTERNS = {
    "bigint": r"\A[-+]?\d++\z",
    "double": r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z",
}


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite a directory with UTF-8 CSV: a header, doubled quotes and empty fields for nulls."""
    df.write.options(
        **_DIALECT,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(location, mode="overwrite")


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str,
    keep_empty_text: bool = True,
    multiline: bool = True,
    line_sep: str = "\n",
) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed value.

    Empty strings are written as ``""`` and preserved on read. If ``keep_empty_text`` is false,
    they are read as null, as in most other tools. ``multiline`` allows line breaks in string
    columns, which prevents Spark from splitting a file across tasks.
    """
    struct = StructType.fromDDL(schema)
    reader = spark.read.schema(struct).options(
        **_DIALECT | {"lineSep": line_sep},
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multiline
        and any(isinstance(field.dataType, StringType) for field in struct),
    )
    if keep_empty_text:
        # An unquoted empty field is always read as null; "" is null only if nullValue is empty.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(location)


def read_csv_inferring(
    spark: SparkSession, location: str, null_tokens: Sequence[str] = PANDAS_NULL_TOKENS
) -> DataFrame:
    """Read CSV files with an unknown schema, inferring each column as bigint, double or string.

    Unlike Spark's built-in inference, this supports multiple null tokens. It scans every row.
    """
    raw_df = spark.read.csv(
        location, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    columns = {
        name: null_if_token(col(f"`{name}`"), null_tokens) for name in raw_df.columns
    }
    dtypes = raw_df.agg(*map(_narrowest_type, columns.values())).first()
    return raw_df.select(
        [columns[name].cast(dtype).alias(name) for name, dtype in zip(columns, dtypes)]
    )


def read_csv_header(
    spark: SparkSession, location: str, line_sep: str = "\n"
) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_DIALECT | {"lineSep": line_sep}).csv(location).columns


def read_line_end(spark: SparkSession, location: str) -> str:
    """Detect the line separator (LF or CRLF) from the first line of a directory's files."""
    first_line = spark.read.text(location, lineSep="\n").first()
    return "\r\n" if first_line and first_line.value.endswith("\r") else "\n"


def _narrowest_type(text: Column) -> Column:
    def can_cast_all(dtype: str) -> Column:
        parsed = when(text.rlike(_NUMBER_PATTERNS[dtype]), text.try_cast(dtype))
        return count(parsed) == count(text)

    return coalesce(
        *[when(can_cast_all(dtype), dtype) for dtype in _NUMBER_PATTERNS], lit("string")
    )
