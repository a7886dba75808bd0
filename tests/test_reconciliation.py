"""Tests that reconciliation and foreign key checks detect errors that row counts miss."""

from pyspark.sql.functions import col
from askmart.model.star import build_star
from askmart.quality.reconciliation import count_dangling_references, reconcile
from askmart.schemas import QUESTION_TAG
from askmart.session import create_small_dataframe
from askmart.sources.tables import current_extract
from tests.support import assert_rows_equal, at, write_data_folder

QUESTIONS = [
    (1, at("2020-01-01"), at("2020-01-02"), None, 0, None, None),
    (2, at("2020-01-02"), None, None, 0, None, None),
]
TAG_ROWS = [(0, 1, "a"), (1, 2, "b"), (2, 2, "b"), (3, 9, None)]


def test_reconcile_counts_changed_values_and_missing_duplicates(spark):
    source_rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "same")]
    target_rows = [(1, "a"), (2, ""), (3, "same"), (4, "b"), (4, "b")]
    dfs = [
        create_small_dataframe(spark, rows, QUESTION_TAG.schema)
        for rows in (source_rows, target_rows)
    ]
    assert_rows_equal(reconcile("tags", *dfs), [("tags", 5, 3, 3, False)])


def test_missing_dimension_members_leave_dangling_references(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, questions=QUESTIONS, question_tags=TAG_ROWS)
    star = build_star(*current_extract(spark, data_dir))
    incomplete_star = star._replace(
        dim_date=star.dim_date.where("day = 1"),
        dim_tag=star.dim_tag.where("tag_id != 1"),
    )
    report_df = count_dangling_references(incomplete_star).where(col("n_dangling") > 0)
    assert_rows_equal(
        report_df.select("column_name", "n_references", "n_dangling", "n_unknown_keys"),
        [
            ("creation_date", 2, 1, 1),
            ("closed_date", 1, 1, 1),
            ("tag_id", 4, 2, 1),
            ("question_id", 4, 1, 1),
        ],
    )
