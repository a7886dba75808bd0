"""Tests that streaming results are independent of row order, batching, restarts and replays."""

import random
import re
from collections import Counter, defaultdict

import pytest

from askmart.catalog import get_sql_definitions
from askmart.jobs import streams
from askmart.schemas import QUESTION, QUESTION_TAG
from askmart.session import create_small_dataframe
from askmart.sources.archives import stream_zip_files
from askmart.storage.store import TableStore
from askmart.streaming import landing
from askmart.streaming.days import DayTable
from askmart.streaming.feeds import make_batch_key_filter
from askmart.streaming.runner import open_stream_store
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    query_duckdb,
    get_executed_plan,
    collect_rows,
    settings,
    write_data_folder,
    write_table,
    build_zip_archive,
)

N_BATCHES = 3


def run_in_batches(spark, tmp_path, job, *streamed_tables):
    """Run the job on shuffled batches of edge-case data and return its rows after each batch.

    The second batch's checkpoint commit is deleted to simulate a crash just before the commit,
    so Spark replays that batch.
    """
    tables, results = generate_edge_case_tables(), []
    for name in tables.keys() - set(streamed_tables):
        write_table(tmp_path / "in" / f"{name}.parquet", name, tables[name])
    for name in streamed_tables:
        random.Random(name).shuffle(tables[name])
    for batch_id in range(N_BATCHES):
        for name in streamed_tables:
            path = tmp_path / "in" / f"{name}.parquet" / f"{batch_id}.parquet"
            write_table(path, name, tables[name][batch_id::N_BATCHES])
        results.append(
            collect_rows(job(spark, str(tmp_path / "in"), str(tmp_path / "out")))
        )
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (tmp_path / "out" / "checkpoint" / "commits" / commit_file).unlink()
    return results


def compute_archive_totals(data_dir):
    rows_by_archive = defaultdict(list)
    for path, _, *values in brute_force.read_archives(
        data_dir, "question_archives", QUESTION
    ):
        rows_by_archive[path].append(values)
    for path, rows in rows_by_archive.items():
        ids, created, closed, _, scores, *_ = zip(*rows)
        yield path, len(rows), min(ids), max(ids), max(created), sum(
            map(bool, closed)
        ), sum(scores)


def assert_tag_dimension(rows, data_dir):
    initial_keys = {
        tag: key
        for key, tag in query_duckdb(data_dir, get_sql_definitions()["build_dim_tag"])
    }
    changes = query_duckdb(data_dir, "SELECT DISTINCT change_id, tag FROM tag_feed")
    added_counts = Counter(tag for _, tag in changes)
    expected = [
        (tag, initial_keys.get(tag), added_counts[tag])
        for tag in initial_keys.keys() | added_counts.keys()
    ]
    assert_rows_equal(
        [(tag, initial_key, n_added) for tag, _, initial_key, n_added in rows], expected
    )
    assert sorted(key for _, key, _, _ in rows) == list(range(len(rows)))
    assert all(initial_key in (None, key) for _, key, initial_key, _ in rows)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (streams.stream_feed_to_lake, ["question_feed"]),
        (streams.stream_fact_question_upsert, ["question_feed"]),
        (streams.stream_monthly_activity, ["question_feed"]),
        (streams.stream_status_transitions, ["question_feed"]),
        (streams.stream_questions_per_tag, ["question_tags"]),
        (streams.stream_trending_tags, ["tag_feed"]),
        (streams.stream_question_tag_join, ["question_feed", "tag_feed"]),
        (streams.stream_owner_sessions, ["questions"]),
    ],
)
def test_micro_batches_with_replay_match_batch_result(
    cluster_like, tmp_path, awkward_dir, job, streamed
):
    results = run_in_batches(cluster_like, tmp_path, job, *streamed)
    assert_rows_equal(
        results[-1], query_duckdb(awkward_dir, get_sql_definitions()[job.__name__])
    )


def test_leftover_task_output_from_killed_batch_does_not_create_duplicates(
    spark, tmp_path
):
    ts = at("2024-01-01")
    change = (1, ts, ts, 7, ts, None, None, 0, None, None)
    data_dir = write_data_folder(tmp_path / "in", question_feed=[change])
    # Task output remains here if the application crashes before the job is committed.
    task_dir = tmp_path / "out/on_time/_temporary/0/task_202401010000_0001_m_000000"
    write_table(
        task_dir / "change_date=2024-01-01/part.parquet", "question_feed", [change]
    )
    (tmp_path / "out/checkpoint").mkdir()
    assert (
        streams.stream_feed_to_lake(spark, data_dir, str(tmp_path / "out")).count() == 1
    )


def test_archives_are_ingested(spark, data_dir):
    assert_rows_equal(
        streams.stream_archive_ingest(spark, data_dir), compute_archive_totals(data_dir)
    )


def test_archives_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, awkward_dir
):
    results = run_in_batches(
        spark, tmp_path, streams.stream_archive_ingest, "question_archives"
    )
    assert_rows_equal(results[-1], compute_archive_totals(awkward_dir))


def test_zip_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for question_id, name in ((1, "a.zip"), (2, "B.ZIP")):
        (input_dir / name).write_bytes(build_zip_archive(f"Id,Tag\n{question_id},NA"))
        files_df = stream_zip_files(spark, str(input_dir))
        landing.start_archive_ingest(
            files_df, QUESTION_TAG, output_dir
        ).awaitTermination()
    ingested_df = landing.read_ingested(spark, QUESTION_TAG, output_dir)
    assert_rows_equal(ingested_df.select("id", "tag"), [(1, "NA"), (2, "NA")])


def test_invalid_archive_fails_stream(spark, tmp_path):
    # The payload is intentionally corrupt.
    data_dir = write_data_folder(
        tmp_path, question_archives=[("culprit.zip", b"not a zip")]
    )
    with pytest.raises(Exception, match="culprit.zip"):
        streams.stream_archive_ingest(spark, data_dir)


def test_new_tags_get_sequential_surrogate_keys(spark, data_dir):
    assert_tag_dimension(
        collect_rows(streams.stream_tag_dimension(spark, data_dir)), data_dir
    )


def test_tag_keys_are_stable_across_restarts(spark, tmp_path, awkward_dir):
    results = run_in_batches(spark, tmp_path, streams.stream_tag_dimension, "tag_feed")
    assert_tag_dimension(results[-1], awkward_dir)
    first, second, third = ({row[:2] for row in rows} for rows in results)
    assert first <= second <= third


def test_late_question_merges_two_sessions(spark, tmp_path):
    def ingest_question(question_id, time):
        row = (question_id, at(f"2020-01-01T{time}"), None, None, 0, 1, 0)
        write_table(
            tmp_path / "in" / "questions.parquet" / f"{question_id}.parquet",
            "questions",
            [row],
        )
        return streams.stream_owner_sessions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    ingest_question(1, "10:00")
    assert ingest_question(2, "11:00").count() == 2
    assert_rows_equal(
        ingest_question(3, "10:30"),
        [(1, at("2020-01-01T10:00"), at("2020-01-01T11:00"), 3, 0)],
    )


def test_rejects_existing_tables_with_missing_checkpoint(spark, empty_dir, tmp_path):
    open_stream_store(spark, str(tmp_path)).commit(batch_id=0)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        streams.stream_owner_sessions(spark, empty_dir, str(tmp_path))


def test_heavily_duplicated_change_is_counted_once(spark, tmp_path):
    duplicates = [(1, at("2024-01-01"), at("2024-01-01"), 7, "a")] * 50_000
    trending_df = streams.stream_trending_tags(
        spark, write_data_folder(tmp_path, tag_feed=duplicates)
    )
    assert_rows_equal(trending_df.select("tag", "n_added"), [("a", 1)] * 7)


def test_batch_prunes_date_partitions_and_deduplicates_in_jvm(
    spark, tmp_path, monkeypatch
):
    schema = "change_id bigint, changed_at timestamp"
    table = DayTable(spark, str(tmp_path), schema)
    table.add_first_deliveries(
        create_small_dataframe(spark, [(1, at("2024-01-01"))], schema), 0
    )
    # Listing this partition would fail because its directory layout conflicts with the others.
    write_table(
        tmp_path / "change_date=2020-01-01/stray=1/part.parquet", "tag_feed", []
    )
    written_dfs = []
    monkeypatch.setattr(table, "write", lambda rows, batch_id: written_dfs.append(rows))
    batch_df = create_small_dataframe(
        spark, [(1, at("2024-01-01")), (2, at("2024-01-02"))] * 50, schema
    )
    table.add_first_deliveries(batch_df, 1)
    assert_rows_equal(written_dfs[0].select("change_id"), [(2,)])
    plan = get_executed_plan(written_dfs[0])
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_batch_key_filter_avoids_shuffling_stored_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(10_000).selectExpr("id", "'old' AS state"))
    store.merge(
        "t", spark.range(0, 10_000, 2).selectExpr("id", "'new' AS state"), ["id"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = store.read("t", only=make_batch_key_filter(spark.range(3), "id"))
        assert_rows_equal(matched_df, [(0, "new"), (1, "old"), (2, "new")])
        *fragments_above_scans, _ = get_executed_plan(matched_df).split("FileScan")
    assert len(fragments_above_scans) == 2
    assert all(
        "LeftSemi" in fragment.rpartition("Exchange hash")[2]
        for fragment in fragments_above_scans
    )
