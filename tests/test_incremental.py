"""Tests for incremental merges of extracts into stored tables."""

import pytest

from askmart.jobs import build, incremental
from askmart.model.star import Star, build_star
from askmart.plans import months
from askmart.plans.incremental import StarLoad
from askmart.schemas import FACT_QUESTION_TAG, LANDED_SCHEMAS
from askmart.session import create_small_dataframe
from askmart.sources.tables import current_extract, previous_extract
from askmart.storage.store import TableStore
from tests.support import assert_rows_equal, query_duckdb, collect_rows


def test_merged_fact_matches_full_rebuild(spark, data_dir):
    previous_by_id = {
        row[0]: row for row in query_duckdb(data_dir, "FROM questions_prev")
    }
    actions = {}
    for row in query_duckdb(data_dir, "FROM questions"):
        if row[0] not in previous_by_id:
            actions[row[0]] = "inserted"
        else:
            actions[row[0]] = (
                "unchanged" if previous_by_id[row[0]] == row else "updated"
            )
    rebuilt_rows = collect_rows(build.build_fact_question(spark, data_dir))
    merged_df = incremental.merge_fact_question(spark, data_dir)
    assert_rows_equal(merged_df, [(*row, actions[row[0]]) for row in rebuilt_rows])


@pytest.mark.parametrize(
    "job",
    [
        incremental.merge_fact_question,
        incremental.extend_dim_tag,
        incremental.merge_fact_question_tag,
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), first_run_rows)


@pytest.mark.parametrize("order", [1, -1])
def test_merge_jobs_on_shared_store_are_order_independent(
    spark, awkward_dir, tmp_path, order
):
    jobs = [
        incremental.merge_fact_question,
        incremental.extend_dim_tag,
        incremental.merge_fact_question_tag,
    ][::order]
    standalone_results = {job: collect_rows(job(spark, awkward_dir)) for job in jobs}
    for job in [*jobs, jobs[0]]:
        assert_rows_equal(
            job(spark, awkward_dir, str(tmp_path)), standalone_results[job]
        )


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    def assert_store_matches(questions_df, tags_df):
        stored_star = Star.read(TableStore(spark, str(tmp_path)).read)
        expected_df = build_star(questions_df, tags_df).fact_question
        assert_rows_equal(
            stored_star.fact_question.select(expected_df.columns),
            collect_rows(expected_df),
        )
        stored_tags_df = stored_star.fact_question_tag.join(
            stored_star.dim_tag, "tag_id"
        )
        assert_rows_equal(
            stored_tags_df.select("question_id", "tag"),
            collect_rows(tags_df.select("id", "tag")),
        )

    previous = previous_extract(spark, awkward_dir)
    current = current_extract(spark, awkward_dir)
    StarLoad(spark, str(tmp_path)).apply(*previous).commit()
    uncommitted_load = StarLoad(spark, str(tmp_path)).apply(*current)
    assert_store_matches(*previous)
    retried_load = StarLoad(spark, str(tmp_path)).apply(*current)
    retried_load.commit()
    assert retried_load.changes == uncommitted_load.changes
    assert_store_matches(*current)


def test_merge_deletes_newest_duplicate_bridge_rows_first(spark, tmp_path):
    for n_copies, load_numbers in (
        (2, [1, 1]),
        (5, [1, 1, 2, 2, 2]),
        (3, [1, 1, 2]),
        (0, []),
        (1, [5]),
    ):
        rows = [(position, 1, None) for position in range(n_copies)]
        tags_df = create_small_dataframe(spark, rows, LANDED_SCHEMAS["question_tags"])
        load = StarLoad(spark, str(tmp_path))
        store = load.extend_tags(tags_df).merge_tag_rows(tags_df).commit()
        assert_rows_equal(
            store.read(FACT_QUESTION_TAG).select("load_no"), zip(load_numbers)
        )


def test_refresh_rewrites_only_changed_month_partitions(spark, awkward_dir, tmp_path):
    def list_partition_files(month):
        return set((tmp_path / f"year=2016/month={month}").glob("*.parquet"))

    previous_df, current_df = (
        build_star(*extract(spark, awkward_dir)).fact_question
        for extract in (previous_extract, current_extract)
    )
    months.write_month_partitions(previous_df, str(tmp_path))
    july_files = list_partition_files(7)
    january_files = list_partition_files(1)
    report_df = months.refresh_month_partitions(current_df, str(tmp_path)).where(
        "year = 2016"
    )
    outcomes = dict(collect_rows(report_df.select("month", "outcome")))
    assert [outcomes[month] for month in (1, 7, 8, 9)] == [
        "rewritten",
        "kept",
        "dropped",
        "added",
    ]
    assert july_files and list_partition_files(7) == july_files
    assert list_partition_files(1).isdisjoint(january_files)
    assert_rows_equal(
        months.read_month_partitions(spark, str(tmp_path)).select(current_df.columns),
        collect_rows(current_df),
    )
    rerun_report_df = months.refresh_month_partitions(current_df, str(tmp_path))
    assert collect_rows(rerun_report_df.select("outcome").distinct()) == [("kept",)]
