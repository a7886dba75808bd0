"""Strict parsing of CSV lines into typed rows, with a reason for each rejected line.

Spark's CSV reader is permissive: it accepts stray quotes, padded numbers and partial dates, and it
doesn't validate pruned columns. The source format is stricter:

* A field is unquoted (no comma or quote) or fully double-quoted, with inner quotes doubled.
* Whitespace is not trimmed. Empty fields are null, as is ``NA`` in non-string columns.
* An integer is an optional minus sign and ASCII digits, within the range of its type.
* A timestamp is a valid ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset such as ``+05:30``.

Every function takes a DataFrame with a ``line_text`` column and preserves its other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    to_json,
    try_to_timestamp,
    when,
)

from askmart.functions.text import null_if_token
from askmart.operators.rows import unpivot_columns
from askmart.schemas import Dataset, CsvField

MISSING_TOKENS = ("", "NA")
TEXT_FILE_ORDER = ("file_name", "block_start", "line_in_block")

# Possessive quantifiers keep very long lines from overflowing the regex engine's stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++\.[0-9]++\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"

# (pattern, replacement) pairs per SQL type that normalize formatting without changing the value.
_PADDING_REPAIR = (r"\A[ \t]++|(?<![ \t])[ \t]++\z", "")
_INTEGER_REPAIR = (r"\A(?:\+|(-))?([0-9]++)(?:\.0++)?\z", "$1$2")
_REPAIRS = {
    "int": [_PADDING_REPAIR, _INTEGER_REPAIR],
    "bigint": [_PADDING_REPAIR, _INTEGER_REPAIR],
    "timestamp": [_PADDING_REPAIR, (r"\A(\d{4}-\d\d-\d\d) (?=[\d:]{8}[Z+-])", "$1T")],
    "string": [],
}

# Ordered from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read plain CSV files as lines, with the ``TEXT_FILE_ORDER`` columns that give file order."""
    return spark.read.text(location, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("line_in_block"),
        col("value").alias("line_text"),
    )


def filter_data_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter out empty lines and header lines."""
    return lines.where(~col("line_text").isin("", dataset.header))


def parse_lines(lines: DataFrame, dataset: Dataset, repair: bool = False) -> DataFrame:
    """Parse data lines into typed columns, setting ``reason`` and ``column_name`` if malformed.

    The reason is ``quoting``, ``field_count`` or, for the first invalid field,
    ``missing_value``, ``bad_time`` or ``bad_integer``. With ``repair``, unambiguous formatting
    errors in numbers and timestamps are corrected first.
    """
    text_columns, typed_columns = {}, {}
    for position, field in enumerate(dataset.fields):
        text_columns[f"_{field.column}"] = _extract_field_text(
            get("_fields", position), field, dataset, repair
        )
        typed_columns[field.column] = _cast_field(
            col(f"_{field.column}"), field, dataset.time_format
        )
    parsed = (
        filter_data_lines(lines, dataset)
        .withColumn("_fields", _split_fields(col("line_text")))
        .withColumns(text_columns)
        .withColumns(typed_columns)
    )
    # The generator blocks predicate pushdown on ``reason``, which would repeat all the parsing.
    return parsed.select(
        *lines.columns, *dataset.columns, inline(array(_first_parse_error(dataset)))
    )


def select_valid_rows(
    parsed: DataFrame, dataset: Dataset, strict: bool = False
) -> DataFrame:
    """The typed rows of the well-formed lines. If ``strict``, a malformed line fails the job."""
    parser_columns = ("line_text", "reason", "column_name")
    is_valid = isnull("reason")
    if strict:
        context_columns = [
            name for name in parsed.columns if name not in dataset.columns
        ]
        message = concat(
            lit(f"malformed {dataset.name} line: "), to_json(struct(*context_columns))
        )
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return parsed.where(is_valid).drop(*parser_columns)


def select_malformed_lines(parsed: DataFrame, dataset: Dataset) -> DataFrame:
    """The malformed lines, unchanged, with their reason and the column at fault."""
    return parsed.where(isnotnull("reason")).drop(*dataset.columns)


def infer_column_types(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Infer each column's type per file, as a reader without a schema would.

    Lines are split on every comma. Those whose field count differs from the header's are ignored.
    """
    n_fields = len(dataset.fields)
    parts = split("line_text", ",", n_fields + 1)
    is_data_line = (size(parts) == n_fields) & (col("line_text") != dataset.header)
    split_lines = lines.select("file_name", when(is_data_line, parts).alias("parts"))
    type_ranks = split_lines.select(
        "file_name",
        *[
            _type_rank(get("parts", i)).alias(f.header)
            for i, f in enumerate(dataset.fields)
        ],
    )
    type_names = lit(list(_INFERRED_TYPES))
    summaries = [
        struct(
            type_names[coalesce(F.max(f.header), lit(0))].alias("inferred_type"),
            count_if(col(f.header) > 0).alias("n_values"),
            count_if(col(f.header) == 0).alias("n_missing"),
        ).alias(f.header)
        for f in dataset.fields
    ]
    columns_by_header = {f.header: col(f.header) for f in dataset.fields}
    return (
        type_ranks.groupBy("file_name")
        .agg(*summaries)
        .select(
            "file_name", unpivot_columns(columns_by_header, "column_name", "summary")
        )
        .select("file_name", "column_name", "summary.*")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def _strip_quotes(raw: Column) -> Column:
    return substring(raw, 2, length(raw) - 2)


def _extract_field_text(
    raw: Column, field: CsvField, dataset: Dataset, repair: bool
) -> Column:
    unquoted = replace(_strip_quotes(raw), lit('""'), lit('"'))
    text = when(raw.startswith('"'), unquoted).otherwise(raw)
    for pattern, replacement in _REPAIRS[field.sql_type] if repair else ():
        text = regexp_replace(text, pattern, replacement)
    null_tokens = ("",) if field.sql_type == "string" else MISSING_TOKENS
    return null_if_token(text, null_tokens + dataset.extra_null_tokens)


def _cast_field(text: Column, field: CsvField, time_format: str | None) -> Column:
    """Cast text to the field's SQL type, returning null if it is missing or invalid."""
    if field.sql_type == "string":
        return text
    if field.sql_type == "timestamp" and time_format:
        return try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    pattern = _TIMESTAMP_PATTERN if field.sql_type == "timestamp" else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(field.sql_type))


def _first_parse_error(dataset: Dataset) -> Column:
    def build_error(reason: str | None, header: str | None = None) -> Column:
        return struct(
            lit(reason).cast("string").alias("reason"),
            lit(header).cast("string").alias("column_name"),
        )

    error = when(isnull("_fields"), build_error("quoting"))
    error = error.when(
        size("_fields") != len(dataset.fields), build_error("field_count")
    )
    for field in dataset.fields:
        is_missing = isnull(f"_{field.column}")
        if field.required:
            error = error.when(is_missing, build_error("missing_value", field.header))
        if field.sql_type != "string":
            reason = "bad_time" if field.sql_type == "timestamp" else "bad_integer"
            error = error.when(
                ~is_missing & isnull(field.column), build_error(reason, field.header)
            )
    return error.otherwise(build_error(None))


def _type_rank(raw: Column) -> Column:
    """Return the index in ``_INFERRED_TYPES`` of the narrowest type that fits the value."""
    is_quoted = raw.startswith('"') & raw.endswith('"') & (length(raw) > 1)
    text = when(is_quoted, _strip_quotes(raw)).otherwise(raw)
    return (
        when(text.isin(*MISSING_TOKENS), 0)
        .when(text.rlike(_INTEGER_PATTERN), 1)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )
