"""Tests for the table store, data lake, warehouses and scratch storage."""

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name

from askmart.jobs.build import build_fact_question
from askmart.schemas import DIM_TAG, FACT_QUESTION_TAG, PUBLISHED_SCHEMAS
from askmart.session import create_small_dataframe
from askmart.storage import store as store_module
from askmart.storage.csv_files import read_csv, read_csv_inferring, write_csv
from askmart.storage.files import Journal
from askmart.storage.store import TableStore
from askmart.storage.workspace import materialize, short_lived_scratch
from tests.awkward import TAGS
from tests.support import assert_rows_equal


def create_tags_df(spark, rows):
    return create_small_dataframe(spark, rows, PUBLISHED_SCHEMAS[DIM_TAG])


def test_csv_round_trips_arbitrary_text_with_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(1)
    alphabet = '",\\\n\r \t\0#\ufeff\u2028\x85é'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    rows = list(enumerate(texts + TAGS))
    write_csv(create_tags_df(spark, rows), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), PUBLISHED_SCHEMAS[DIM_TAG]), rows)

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (int(record["tag_id"]), record["tag"])
                for record in csv.DictReader(file)
            ]
    assert_rows_equal(records, [(key, text or "") for key, text in rows])


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    lines = ["whole,a.b,huge,text,none", "1,2,NA,3,", f'null,-.5e1,{2**64},"x\ny",nan']
    (tmp_path / "table.csv").write_text("\n".join(lines))
    df = read_csv_inferring(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "bigint",
    ]
    assert_rows_equal(
        df, [(1, 2.0, None, "3", None), (None, -5.0, 2.0**64, "x\ny", None)]
    )


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for version in range(1, 12):
        assert journal.append({"n": version}) == version
        assert journal.latest() == {"n": version}


def test_uncommitted_writes_are_not_visible_to_other_readers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", create_tags_df(spark, [(1, "a"), (2, "b")]))
    store.commit()
    uncommitted_store = TableStore(spark, str(tmp_path))
    uncommitted_store.merge("t", create_tags_df(spark, [(1, "changed")]), ["tag_id"])
    assert_rows_equal(uncommitted_store.read("t"), [(1, "changed"), (2, "b")])
    assert_rows_equal(TableStore(spark, str(tmp_path)).read("t"), [(1, "a"), (2, "b")])


def test_second_concurrent_commit_fails(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


@pytest.mark.parametrize(
    "n_initial", [4, 400], ids=["rewritten", "small folders combined"]
)
def test_store_matches_reference_model_across_compactions(
    spark, tmp_path, monkeypatch, n_initial
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng = random.Random(n_initial)
    expected = [(key, "initial") for key in [None, *range(n_initial)]]
    store = TableStore(spark, str(tmp_path))
    store.replace("t", create_tags_df(spark, expected))
    for step, action in enumerate(["merge", "append", "delete"] * 3):
        keys = rng.sample([None, *range(6)], 3)
        rows = [(key, f"step {step}") for key in keys]
        if action == "append":
            store.append("t", create_tags_df(spark, rows))
        elif action == "merge":
            store.merge("t", create_tags_df(spark, rows), ["tag_id"])
        else:
            store.delete("t", create_tags_df(spark, rows).select("tag_id"))
        expected = [row for row in expected if action == "append" or row[0] not in keys]
        expected += [] if action == "delete" else rows
        store.commit()
        store = TableStore(spark, str(tmp_path))
        assert_rows_equal(store.read("t"), expected)
        assert len(store.live_folders()) <= 3


def create_tag_tables(spark, tag):
    bridge_df = create_small_dataframe(
        spark, [(len(tag), 0, 0)], PUBLISHED_SCHEMAS[FACT_QUESTION_TAG]
    )
    return {DIM_TAG: create_tags_df(spark, [(0, tag)]), FACT_QUESTION_TAG: bridge_df}


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_files(spark):
    def get_input_path(df):
        return Path(urlparse(df.select(input_file_name()).first()[0]).path)

    unscoped_path = get_input_path(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        scoped_path = get_input_path(materialize(spark.range(3)))
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists()
    assert not scoped_path.exists()
