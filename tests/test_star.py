"""Tests for the star schema, its reports and their query plans, using sample forum data."""

import re
from datetime import date

import pytest

from askmart.jobs import build, reports
from askmart.model import star
from askmart.model.tagging import join_question_tags
from askmart.schemas import QUESTION
from askmart.sources.tables import current_extract, read_table
from tests.brute_force import derive_status
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    get_executed_plan,
    collect_rows,
    settings,
)

QUESTIONS_CSV = """\
Id,CreationDate,ClosedDate,DeletionDate,Score,OwnerUserId,AnswerCount
1,2015-12-31T23:59:59Z,NA,NA,5,101,2
2,2016-01-01T00:00:00Z,2016-02-29T12:00:00Z,NA,-3,102,0
3,2016-01-03T08:30:00Z,NA,2016-04-01T00:00:00Z,0,NA,NA
4,2016-01-04T09:00:00Z,2016-03-31T23:59:59Z,2016-04-01T10:00:00Z,10,101,7
5,2016-02-29T18:00:00Z,NA,NA,1,103,1
6,2016-02-29T19:00:00Z,,,100,104,
"""
TAGS_CSV = (
    "Id,Tag\n1,python\n1,c#\n2,null\n3,python\n3,nan\n4,.net\n4,.net\n5,\n99,rust\n"
)


def test_fact_question_preserves_all_questions(spark, data_dir):
    expected = [
        (*row, *[ts and ts.date() for ts in row[1:4]], derive_status(*row[2:4]))
        for row in query_duckdb(data_dir, "FROM questions")
    ]
    fact_df = build.build_fact_question(spark, data_dir)
    assert_rows_equal(fact_df.drop("hash_key"), expected)
    assert fact_df.select("hash_key").dropna().distinct().count() == len(expected)


def test_bridge_table_resolves_to_source_tag_rows(spark, data_dir):
    tags_by_id = dict(collect_rows(build.build_dim_tag(spark, data_dir)))
    bridge_rows = collect_rows(build.build_fact_question_tag(spark, data_dir))
    resolved_rows = [
        (question_id, tags_by_id[tag_id]) for question_id, _, tag_id in bridge_rows
    ]
    assert_rows_equal(
        resolved_rows, query_duckdb(data_dir, "SELECT id, tag FROM question_tags")
    )
    assert (
        len({hash_key for _, hash_key, _ in bridge_rows})
        == len(set(bridge_rows))
        == len(set(resolved_rows))
    )


def test_fact_question_avoids_shuffle_and_dim_date_uses_one_pruned_scan(
    spark, small_dir
):
    hashed_df = star.fingerprinted(read_table(spark, small_dir, "questions"), QUESTION)
    assert "Exchange" not in get_executed_plan(star.fact_question(hashed_df))
    plan = get_executed_plan(star.dim_date(hashed_df))
    assert plan.count("FileScan") == 1
    assert "score" not in plan


def test_tags_are_deduplicated_and_joined_with_one_shuffle_per_table(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(join_question_tags(*current_extract(spark, small_dir)))
    assert plan.count("Exchange") == 2


def test_development_sample_is_deterministic_ten_percent_with_all_tags(
    spark, medium_dir, tmp_path
):
    sample_rows = collect_rows(
        build.consistent_development_sample(spark, medium_dir, str(tmp_path / "a"))
    )
    all_rows = query_duckdb(
        medium_dir,
        "SELECT id, creation_date, score, count(row_pos) "
        "FROM questions LEFT JOIN question_tags USING (id) GROUP BY ALL",
    )
    assert set(sample_rows) <= set(all_rows)
    for years in [range(9999), *[[year] for year in {row[1].year for row in all_rows}]]:
        n_total, n_sampled = (
            sum(row[1].year in years for row in rows)
            for rows in (all_rows, sample_rows)
        )
        assert abs(n_sampled - n_total / 10) <= 1.5 * n_total**0.5 + 1
    sample_dir = str(tmp_path / "a")
    assert (
        query_duckdb(sample_dir, "FROM question_tags ANTI JOIN questions USING (id)")
        == []
    )
    assert_rows_equal(
        build.consistent_development_sample(spark, sample_dir), sample_rows
    )


def test_tag_report_aggregates_by_surrogate_key(spark, awkward_dir):
    plan = get_executed_plan(reports.questions_per_tag(spark, awkward_dir))
    assert re.search(r"HashAggregate\(keys=\[tag_id#\d+L\]", plan)
