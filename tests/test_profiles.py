"""Tests for data profiles, approximate aggregates and audits that have no SQL definition."""

import bisect
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from askmart.jobs import quality, reports
from askmart.quality import audits, profiles
from askmart.schemas import DATASETS, QUESTION_TAG
from askmart.session import create_small_dataframe
from tests import brute_force
from tests.support import assert_rows_equal, query_duckdb, collect_rows


def get_sorted_values(data_dir, table, column):
    query = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY 1"
    return [value for (value,) in query_duckdb(data_dir, query)]


def assert_estimates_within_tolerance(result_df, exact_rows):
    """Assert that the last column is within max(5%, 2) of the exact count, and zero iff that count is."""
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    estimates = {row[:-1]: row[-1] for row in collect_rows(result_df)}
    assert estimates.keys() == exact_counts.keys()
    for key, exact_count in exact_counts.items():
        assert abs(estimates[key] - exact_count) <= max(0.05 * exact_count, 2)
        assert (estimates[key] == 0) == (exact_count == 0)


def test_profile_report_text_matches_reference_statistics(spark, data_dir):
    rows = collect_rows(quality.profile_report_text(spark, data_dir))
    assert sorted(row[0] for row in rows) == [
        "answer_count",
        "id",
        "owner_user_id",
        "score",
    ]
    for column, count, mean, stddev, *quartiles in rows:
        values = get_sorted_values(data_dir, "questions", column)
        assert count == str(len(values))
        if not values:
            assert {mean, stddev, *quartiles} == {None}
            continue
        expected_quartiles = np.quantile(
            np.array(values, float), [0, 0.25, 0.5, 0.75, 1]
        )
        assert quartiles == [f"{value:.6f}" for value in expected_quartiles]
        assert float(mean) == pytest.approx(statistics.mean(values), rel=1e-9, abs=1e-6)
        assert float(stddev) == pytest.approx(
            statistics.stdev(values), rel=1e-9, abs=1e-6
        )


def test_stddev_is_numerically_stable_and_null_for_fewer_than_two_values(spark):
    rows = [
        (10**15 + offset, 7 if offset == 0 else None, None) for offset in range(1000)
    ]
    df = create_small_dataframe(spark, rows, "close bigint, single int, absent int")
    profile_df = profiles.numeric_profile({"t": df}).select(
        "column_name", "n_values", "std"
    )
    stddev = statistics.stdev(range(1000))
    assert_rows_equal(
        profile_df, [("close", 1000, stddev), ("single", 1, None), ("absent", 0, None)]
    )


def test_detects_drift_within_single_bin(spark):
    before_df, after_df = (
        spark.range(10**12 + shift, 10**12 + shift + 1000) for shift in (0, 250)
    )
    assert_rows_equal(
        profiles.distribution_drift(before_df, after_df).select("distance"), [(0.25,)]
    )


def test_profile_is_empty_without_numeric_columns(spark):
    assert profiles.numeric_profile(
        {"t": create_small_dataframe(spark, [("a",)], "text string")}
    ).isEmpty()


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_quartiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(quality.approx_profile_quartiles(spark, data_dir))
    assert len(rows) == 5
    for table, column, n, min_value, *quartiles, max_value in rows:
        values = get_sorted_values(data_dir, table, column)
        assert n == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            if not values:
                assert estimate is None
                continue
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1)
                <= probability * n
                <= max_rank + (0.001 * n + 1)
            )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_owner_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    per_tag_sql = """
        SELECT tag, count(*), count(DISTINCT owner_user_id)
        FROM question_tags JOIN questions USING (id) WHERE tag IS NOT NULL GROUP BY tag
    """
    per_period_sql = """
        SELECT coalesce(grain, 'all'), date_trunc(grain, creation_date)::DATE,
               count(*), count(DISTINCT owner_user_id)
        FROM (SELECT *, unnest(['day', 'month', 'year', NULL]) AS grain FROM questions) GROUP BY ALL
    """
    assert_estimates_within_tolerance(
        reports.approx_owners_per_tag(spark, data_dir),
        query_duckdb(data_dir, per_tag_sql),
    )
    assert_estimates_within_tolerance(
        reports.approx_owner_rollup(spark, data_dir),
        query_duckdb(data_dir, per_period_sql),
    )


def test_spelling_variants(spark, data_dir):
    variants = defaultdict(Counter)
    for (tag,) in query_duckdb(
        data_dir, "SELECT tag FROM question_tags WHERE tag IS NOT NULL"
    ):
        variants[unicodedata.normalize("NFKC", tag).lower().strip(" \t\r\n")][tag] += 1
    expected = [
        (tag, normalized_tag, n, max(sorted(spellings), key=spellings.get))
        for normalized_tag, spellings in variants.items()
        for tag, n in spellings.items()
        if normalized_tag and len(spellings) > 1
    ]
    assert_rows_equal(quality.tag_spelling_variants(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("hash_keys", "expected"),
    [([1, 1], (0, 1, 1)), ([1, 2], (1, 1, 2))],
    ids=["constant", "differs between extracts"],
)
def test_fingerprint_audit_detects_collisions_and_unstable_hashes(
    spark, monkeypatch, hash_keys, expected
):
    keys = iter(hash_keys)
    monkeypatch.setattr(
        audits,
        "fingerprinted",
        lambda df, _: df.withColumn("hash_key", lit(next(keys))),
    )
    before_df = create_small_dataframe(spark, [(1, "a")], QUESTION_TAG.schema)
    after_df = create_small_dataframe(
        spark, [(1, "a"), (1, None), (2, "a")], QUESTION_TAG.schema
    )
    audit_df = audits.audit_fingerprints(QUESTION_TAG, before_df, after_df)
    assert_rows_equal(audit_df, [("question_tag", 4, 3, 1, *expected)])


def test_raw_archive_profile_matches_pandas_describe(spark, data_dir):
    expected = []
    for table, dataset in zip(("question_archives", "tag_archives"), DATASETS):
        rows = [row[2:] for row in brute_force.read_archives(data_dir, table, dataset)]
        for position, field in enumerate(dataset.fields):
            if field.sql_type.endswith("int"):
                count, *stats = pd.Series(
                    [row[position] for row in rows], dtype=float
                ).describe()
                stats = [None if pd.isna(stat) else stat for stat in stats]
                expected.append((dataset.name, field.header, int(count), *stats))
    assert_rows_equal(quality.profile_raw_archives(spark, data_dir), expected)


def test_profile_does_not_scan_copied_column(spark):
    unreadable_df = spark.range(5).selectExpr("bigint(raise_error('read')) AS n")
    tables = {"a": spark.range(5), "b": unreadable_df}
    profile_df = profiles.numeric_profile(tables, copies={("b", "n"): ("a", "id")})
    assert_rows_equal(
        profile_df.select("table_name", "n_values", "p50"),
        [("a", 5, 2.0), ("b", 5, 2.0)],
    )
