"""Schema definitions for the source files, landed tables and published tables."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CsvField:
    """A CSV field definition: header, column name, SQL type and nullability."""

    header: str
    column: str
    sql_type: str
    required: bool = False


@dataclass(frozen=True)
class Dataset:
    """One of an extract's two source datasets, and the target table for its hashed rows.

    ``time_format`` is a Spark datetime pattern for files that use UTC timestamps without an offset
    instead of ISO 8601. ``extra_null_tokens`` are parsed as null in every field, including strings.
    """

    name: str
    hashed_table: str
    fields: tuple[CsvField, ...]
    time_format: str | None = None
    extra_null_tokens: tuple[str, ...] = ()

    def with_id_header(self, header: str) -> Dataset:
        """Return a copy with a different header for the first column, such as ``ID``."""
        return replace(
            self, fields=(replace(self.fields[0], header=header), *self.fields[1:])
        )

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(field.header for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """Column names in field order."""
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.column} {field.sql_type}" for field in self.fields)


QUESTIONS_HASH = "questions_hash"
QUESTION_TAGS_HASH = "question_tags_hash"
DIM_DATE = "dimDate"
DIM_TAG = "dimTag"
FACT_QUESTION = "factQuestion"
FACT_QUESTION_TAG = "factQuestionTag"

HASHED_TABLES = (QUESTIONS_HASH, QUESTION_TAGS_HASH)
STAR_TABLES = (DIM_DATE, DIM_TAG, FACT_QUESTION, FACT_QUESTION_TAG)

QUESTION = Dataset(
    "question",
    QUESTIONS_HASH,
    (
        CsvField("Id", "id", "bigint", required=True),
        CsvField("CreationDate", "creation_date", "timestamp", required=True),
        CsvField("ClosedDate", "closed_date", "timestamp"),
        CsvField("DeletionDate", "deletion_date", "timestamp"),
        CsvField("Score", "score", "int", required=True),
        CsvField("OwnerUserId", "owner_user_id", "bigint"),
        CsvField("AnswerCount", "answer_count", "int"),
    ),
)
QUESTION_TAG = Dataset(
    "question_tag",
    QUESTION_TAGS_HASH,
    (CsvField("Id", "id", "bigint", required=True), CsvField("Tag", "tag", "string")),
)
DATASETS = (QUESTION, QUESTION_TAG)

# Maps each question lifecycle event to its date column.
DATE_ROLES = {
    "created": "creation_date",
    "closed": "closed_date",
    "deleted": "deletion_date",
}

PUBLISHED_SCHEMAS = {
    QUESTIONS_HASH: f"{QUESTION.schema}, hash_key bigint",
    QUESTION_TAGS_HASH: f"{QUESTION_TAG.schema}, hash_key bigint",
    DIM_DATE: "date date, day int, weekday int, week int, month int, quarter int, year int",
    DIM_TAG: "tag_id bigint, tag string",
    FACT_QUESTION: (
        "id bigint, creation_datetime timestamp, closed_datetime timestamp, "
        "deletion_datetime timestamp, score int, owner_user_id bigint, answer_count int, "
        "hash_key bigint, creation_date date, closed_date date, deletion_date date, status string"
    ),
    FACT_QUESTION_TAG: "question_id bigint, hash_key bigint, tag_id bigint",
}

# Tables whose string columns may contain line breaks.
FREE_TEXT_TABLES = (QUESTION_TAGS_HASH, DIM_TAG)

# Star schema column names and order from the data dictionary, which warehouse SQL relies on.
DICTIONARY_NAMES = {
    DIM_DATE: {
        name: name.title()
        for name in ("date", "day", "weekday", "week", "month", "quarter", "year")
    },
    DIM_TAG: {"tag_id": "TagID", "tag": "Tag"},
    FACT_QUESTION: {
        "id": "ID",
        "owner_user_id": "OwnerUserID",
        "score": "Score",
        "answer_count": "AnswerCount",
        "status": "Status",
        "creation_datetime": "CreationDateTime",
        "creation_date": "CreationDate",
        "closed_datetime": "ClosedDateTime",
        "closed_date": "ClosedDate",
        "deletion_datetime": "DeletionDateTime",
        "deletion_date": "DeletionDate",
        "hash_key": "Hash_key",
    },
    FACT_QUESTION_TAG: {
        "question_id": "QuestionID",
        "tag_id": "TagID",
        "hash_key": "Hash_key",
    },
}

_CHANGE_SCHEMA = "change_id bigint, changed_at timestamp, arrived_at timestamp"
_ARCHIVES_SCHEMA = "archive_path string, payload binary"
_LINES_SCHEMA = "line_pos bigint, file_name string, line_text string"

EXTERNAL_STAR_TABLES = {
    DIM_DATE: "published_dim_date",
    DIM_TAG: "published_dim_tag",
    FACT_QUESTION: "published_fact_question",
    FACT_QUESTION_TAG: "published_fact_question_tag",
}

LANDED_SCHEMAS = {
    "questions": QUESTION.schema,
    "questions_prev": QUESTION.schema,
    "question_tags": f"row_pos bigint, {QUESTION_TAG.schema}",
    "question_tags_prev": f"row_pos bigint, {QUESTION_TAG.schema}",
    "question_feed": f"{_CHANGE_SCHEMA}, {QUESTION.schema}",
    "tag_feed": f"{_CHANGE_SCHEMA}, {QUESTION_TAG.schema}",
    "question_archives": _ARCHIVES_SCHEMA,
    "tag_archives": _ARCHIVES_SCHEMA,
    "question_lines": _LINES_SCHEMA,
    "tag_lines": _LINES_SCHEMA,
    "downloads": "download_id bigint, dataset string, fetched_at timestamp, payload binary",
    "erasure_requests": "request_id bigint, owner_user_id bigint, requested_at timestamp",
    # Star schema tables published by an external tool, without row hashes.
    **{
        name: f"row_pos bigint, {PUBLISHED_SCHEMAS[table].replace('hash_key bigint, ', '')}"
        for table, name in EXTERNAL_STAR_TABLES.items()
    },
}
