"""The star schema: two dimensions, the question fact table, and the question-tag bridge table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, struct

from askmart.functions.dates import calendar_parts, utc_date
from askmart.functions.hashing import fingerprint
from askmart.functions.lifecycle import derive_status
from askmart.functions.text import null_if_token
from askmart.operators.joins import join_dimension, null_safe_join
from askmart.operators.ranking import add_global_row_number
from askmart.schemas import DATE_ROLES, QUESTION, QUESTION_TAG, STAR_TABLES, Dataset

FILE_ORDER = ("row_pos",)


class Star(NamedTuple):
    """The four star schema tables, in ``STAR_TABLES`` order."""

    dim_date: DataFrame
    dim_tag: DataFrame
    fact_question: DataFrame
    fact_question_tag: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> Star:
        """Load the star schema using a function that reads a table by name."""
        return cls(*map(read_table, STAR_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by their published names."""
        return dict(zip(STAR_TABLES, self))


def build_star(questions: DataFrame, tag_rows: DataFrame) -> Star:
    """Build the star schema from a full extract."""
    tag_dim = dim_tag(tag_rows)
    return Star(
        dim_date(questions),
        tag_dim,
        fact_question(fingerprinted(questions, QUESTION)),
        fact_question_tag(fingerprinted(tag_rows, QUESTION_TAG), tag_dim),
    )


def fingerprinted(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``hash_key``, a hash of the source columns that excludes the row position."""
    return df.withColumn("hash_key", fingerprint(dataset.columns))


def recompute_hash_key(fact: DataFrame) -> DataFrame:
    """Recompute ``hash_key`` for question fact rows from their current values."""
    source_columns = [
        f"{name}time" if name in DATE_ROLES.values() else name
        for name in QUESTION.columns
    ]
    return fact.withColumn("hash_key", fingerprint(source_columns))


def dim_date(questions: DataFrame) -> DataFrame:
    """Build the date dimension from the UTC dates when questions were created, closed or deleted."""
    dates = explode(array(*map(utc_date, DATE_ROLES.values())))
    distinct_dates = (
        questions.select(dates.alias("date")).where(isnotnull("date")).distinct()
    )
    return distinct_dates.withColumns(calendar_parts("date"))


def fact_question(hashed_questions: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the question fact table with timestamps, UTC dates, status and ``extra_columns``."""
    return hashed_questions.select(
        "id",
        col("creation_date").alias("creation_datetime"),
        col("closed_date").alias("closed_datetime"),
        col("deletion_date").alias("deletion_datetime"),
        "score",
        "owner_user_id",
        "answer_count",
        "hash_key",
        *[utc_date(name).alias(name) for name in DATE_ROLES.values()],
        derive_status().alias("status"),
        *extra_columns,
    )


def tag_members(tag_rows: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Return each distinct tag, including null, with its ``first_seen`` position and ``n_rows``."""
    position = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    return tag_rows.groupBy("tag").agg(
        F.min(position).alias("first_seen"), count("*").alias("n_rows")
    )


def assign_tag_keys(members: DataFrame, first_key: int = 0) -> DataFrame:
    """Assign consecutive ``tag_id`` surrogate keys in order of first appearance."""
    keyed = add_global_row_number(members, ["first_seen"], "tag_id", first_key)
    return keyed.select("tag_id", "tag", "n_rows")


def dim_tag(tag_rows: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Build the tag dimension. Tags are matched exactly, and null gets its own row."""
    return assign_tag_keys(tag_members(tag_rows, order_by)).drop("n_rows")


def build_new_tag_rows(
    tag_dim: DataFrame, tag_rows: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Build rows for tags missing from ``tag_dim``, with keys starting after its maximum key."""
    max_key = tag_dim.agg(F.max("tag_id")).first()[0]
    new_tags = null_safe_join(
        tag_members(tag_rows, order_by), tag_dim, ["tag"], "left_anti"
    )
    return assign_tag_keys(new_tags, 0 if max_key is None else max_key + 1).drop(
        "n_rows"
    )


def with_null_tags(tag_rows: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    """Replace tags that exactly match one of ``null_tokens`` with null."""
    return tag_rows.withColumn("tag", null_if_token(col("tag"), null_tokens))


def fact_question_tag(
    hashed_tag_rows: DataFrame, tag_dim: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the bridge table, replacing tags with surrogate keys and keeping ``extra_columns``."""
    keyed = join_dimension(
        hashed_tag_rows, tag_dim.select("tag_id", "tag"), "tag", "inner"
    )
    return keyed.select(
        col("id").alias("question_id"), "hash_key", "tag_id", *extra_columns
    )
