"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askmart.llm.corpus import CORPUS_SCHEMAS
from askmart.session import create_small_dataframe

# Column names that operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "digest _digest text_hash positions spans rest hidden node component leads copies line"
    " removed_lines depleted _host ruling blocked copy _stowed_0 _stowed_3 a.b"
).split()

# Null, empty and blank texts, null IDs, a duplicate row, and a duplicate ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (None, "a row without an id"),
    (None, None),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (904, "another text under the same id"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], schema_suffix: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of ``(doc_id, text)`` plus any ``schema_suffix`` columns."""
    return create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{schema_suffix}"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and an operator's ``output_columns``, all set to "mine"."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def check_conflicts_and_collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns``, asserting that names are unique and conflicting columns are preserved."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating ``None`` as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate reproducible random words that differ from seed to seed."""
    rng = random.Random(str(seed))
    word_chars = (rng.choices(alphabet, k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, word_chars))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        table = create_small_dataframe(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_duckdb_query(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def has_python_operator(plan: str) -> bool:
    """Return whether a physical plan contains an operator that runs Python."""
    return bool(re.search("EvalPython|InArrow|InPandas|ExistingRDD", plan))
