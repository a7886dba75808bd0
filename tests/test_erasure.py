"""Test that owner erasure is complete, preserves other data, and resumes after interruption."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from askmart.catalog import get_sql_definitions
from askmart.cli import main
from askmart.jobs.incremental import erase_owners
from askmart.model.star import fact_question, fingerprinted
from askmart.plans import erasure
from askmart.schemas import FACT_QUESTION, QUESTION
from askmart.sources.tables import read_table
from tests.support import assert_rows_equal, at, query_duckdb, collect_rows, write_table

ERASED_USER_IDS = [1, 2**40]


def read_all_owner_ids(tables_dir):
    columns = (
        pq.read_table(file)["owner_user_id"] for file in tables_dir.rglob("*.parquet")
    )
    return {owner_id for column in columns for owner_id in column.to_pylist()}


def test_erasure_is_complete_and_idempotent(spark, awkward_dir, tmp_path):
    def list_table_files():
        return {
            file
            for name in erasure.OWNER_TABLES
            for file in (tables_dir / name).iterdir()
        }

    tables_dir = tmp_path / "owners"
    report = collect_rows(erase_owners(spark, awkward_dir, str(tmp_path)))
    files = list_table_files()
    assert_rows_equal(erase_owners(spark, awkward_dir, str(tmp_path)), report)
    assert list_table_files() == files
    assert read_all_owner_ids(tables_dir) & {*ERASED_USER_IDS, 3} == {3}

    write_table(
        tmp_path / "more.parquet", "erasure_requests", [(9, 3, at("2024-01-01"))]
    )
    assert (
        main(
            [
                "erase",
                "--tables",
                str(tables_dir),
                "--requests",
                f"{tmp_path}/more.parquet",
            ]
        )
        == 0
    )
    assert not read_all_owner_ids(tables_dir) & {*ERASED_USER_IDS, 3}

    owner_id = col("owner_user_id")
    questions = read_table(spark, awkward_dir, "questions")
    anonymised_df = questions.withColumn(
        "owner_user_id", when(~owner_id.isin(*ERASED_USER_IDS, 3), owner_id)
    )
    expected_df = fact_question(fingerprinted(anonymised_df, QUESTION))
    assert_rows_equal(
        spark.read.parquet(str(tables_dir / FACT_QUESTION)), collect_rows(expected_df)
    )


def test_erasure_resumes_after_interrupted_table_replacement(
    spark, awkward_dir, tmp_path
):
    original_replace = erasure.replace_parquet

    def fail_after_partial_write(df, location):
        if "/_erasure/" in "".join(df.inputFiles()):
            original_replace(df.limit(1), location)
            raise InterruptedError
        return original_replace(df, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "replace_parquet", fail_after_partial_write)
        erase_owners(spark, awkward_dir, str(tmp_path))
    with pytest.raises(RuntimeError, match="has not finished"):
        erasure.OwnerTables(spark, str(tmp_path / "owners")).read(FACT_QUESTION)
    expected = query_duckdb(awkward_dir, get_sql_definitions()["erase_owners"])
    assert_rows_equal(erase_owners(spark, awkward_dir, str(tmp_path)), expected)
