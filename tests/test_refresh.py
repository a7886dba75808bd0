"""Tests for full refresh output, data quality checks and restarts after interruption."""

from dataclasses import replace

import pytest
from askmart.plans.refresh import Refresh, RefreshStopped
from askmart.quality.checks import check_unique
from askmart.schemas import DATASETS, PUBLISHED_SCHEMAS, QUESTION, QUESTION_TAG
from askmart.session import create_small_dataframe
from askmart.sources.delivery import from_archives, from_table
from askmart.sources.tables import current_extract, read_tables
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    query_duckdb,
    write_data_folder,
    write_table,
    build_zip_archive,
)


def build_forum_archives(data_dir):
    questions, tag_rows = (
        [row[2:] for row in brute_force.read_archives(data_dir, table, dataset)]
        for table, dataset in zip(("question_archives", "tag_archives"), DATASETS)
    )
    tag_ids = {
        tag: tag_id
        for tag_id, tag in enumerate(dict.fromkeys(tag for _, tag in tag_rows))
    }
    return questions, tag_rows, tag_ids


def attempt(spark, data_dir, tmp_path, **options):
    deliveries = map(from_table, current_extract(spark, data_dir), DATASETS)
    return Refresh(*deliveries, str(tmp_path / "staging"), **options)


def test_restart_ignores_partial_output(spark, awkward_dir, tmp_path):
    with pytest.raises(RefreshStopped):
        attempt(spark, awkward_dir, tmp_path, stop_before="factQuestionTag").build()
    orphan_file = tmp_path / "staging/factQuestionTag/left-over.parquet"
    write_table(orphan_file, "question_tags", [(0, 1, "a")])
    restart = attempt(spark, awkward_dir, tmp_path)
    bridge_df = restart.build()["factQuestionTag"]
    assert bridge_df.count() == len(query_duckdb(awkward_dir, "FROM question_tags"))
    rebuilt_tables = [
        table
        for table in PUBLISHED_SCHEMAS
        if restart.stages.built_in_attempt(table) == 2
    ]
    assert rebuilt_tables == ["factQuestionTag"]


def test_restart_does_not_recount_source(spark, awkward_dir, tmp_path):
    first_attempt = attempt(spark, awkward_dir, tmp_path)
    first_attempt.build()
    deliveries = map(from_table, current_extract(spark, awkward_dir), DATASETS)
    stubbed_deliveries = [
        replace(delivery, count_source=pytest.fail) for delivery in deliveries
    ]
    restart = Refresh(*stubbed_deliveries, str(tmp_path / "staging"))
    restart.build()
    assert restart.row_counts == first_attempt.row_counts


def test_refresh_decompresses_each_archive_once(spark, awkward_dir, tmp_path):
    archive_dfs = read_tables(spark, awkward_dir, "question_archives", "tag_archives")
    questions, tags = map(from_archives, archive_dfs, DATASETS)
    # A re-executed task double-counts its lines; only then is the source read again.
    tags.rows.count()
    refresh = Refresh(replace(questions, count_source=pytest.fail), tags, str(tmp_path))
    refresh.build()
    assert all(check.passed and check.rows_before for check in refresh.row_counts)


def test_changed_parse_options_invalidate_stages(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in", tag_archives=[("t", build_zip_archive("Id,Tag\n1,nan"))]
    )
    question_archives_df, tag_archives_df = read_tables(
        spark, data_dir, "question_archives", "tag_archives"
    )
    for null_tokens, expected_tag in (((), "nan"), (("nan",), None)):
        dataset = replace(QUESTION_TAG, extra_null_tokens=null_tokens)
        deliveries = from_archives(question_archives_df, QUESTION), from_archives(
            tag_archives_df, dataset
        )
        assert_rows_equal(
            Refresh(*deliveries, str(tmp_path / "staging")).build()["dimTag"],
            [(0, expected_tag)],
        )


def test_new_delivery_invalidates_stages(spark, tmp_path):
    for tags in (["old"], ["new", "newer"]):
        rows = [(position, 1, tag) for position, tag in enumerate(tags)]
        data_dir = write_data_folder(tmp_path / "landed data", question_tags=rows)
        assert_rows_equal(
            attempt(spark, data_dir, tmp_path).build()["dimTag"], enumerate(tags)
        )


@pytest.mark.parametrize(
    ("values", "passed"),
    [
        ([], True),
        (["a", "A"], True),
        (["a", None], True),
        (["a", "a"], False),
        ([None, None], False),
    ],
)
def test_check_unique_treats_null_as_a_value(spark, values, passed):
    assert (
        check_unique(
            "t", create_small_dataframe(spark, zip(values), "v string"), "v"
        ).passed
        == passed
    )
