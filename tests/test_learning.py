"""Tests for model quality on holdout data and behaviour on degenerate input."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from askmart.jobs import learning as jobs
from askmart.learning import forecast, outcomes, segments
from askmart.sources.tables import current_extract
from tests.support import assert_rows_equal, query_duckdb, collect_rows

OWNER_TAGS_SQL = """
    SELECT DISTINCT owner_user_id, tag, id % 5 = 0 FROM questions JOIN question_tags USING (id)
    WHERE owner_user_id IS NOT NULL AND tag IS NOT NULL
"""
MONTHLY_TAG_COUNTS_SQL = """
    SELECT tag, year(creation_date) * 12 + month(creation_date), count(DISTINCT id)
    FROM questions JOIN question_tags USING (id) WHERE tag IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize(
    ("folder", "least"), [("medium_dir", 0.57), ("large_dir", 0.65)]
)
def test_closure_model_meets_minimum_holdout_auc(spark, request, folder, least):
    scored_df = jobs.predict_question_closure(spark, request.getfixturevalue(folder))
    test_pdf = scored_df.where("held_out").toPandas()
    n_closed = test_pdf.closed.sum()
    n_open = (~test_pdf.closed).sum()
    u_statistic = (
        test_pdf.p_closed.rank()[test_pdf.closed].sum() - n_closed * (n_closed + 1) / 2
    )
    assert u_statistic / (n_closed * n_open) >= least


def test_answer_count_model_beats_mean_baseline(spark, medium_dir):
    scored_pdf = jobs.predict_answer_count(spark, medium_dir).toPandas()
    test_pdf, train_pdf = (
        scored_pdf[scored_pdf.data_split == split] for split in ("test", "train")
    )
    mse = ((test_pdf.predicted_answers - test_pdf.answer_count) ** 2).mean()
    assert (
        mse
        <= 0.95 * ((train_pdf.answer_count.mean() - test_pdf.answer_count) ** 2).mean()
    )


def test_every_question_gets_a_valid_prediction(spark, data_dir):
    closure_rows = collect_rows(jobs.predict_question_closure(spark, data_dir))
    labels_sql = "SELECT id, id % 5 = 0, closed_date IS NOT NULL FROM questions"
    assert_rows_equal(
        [row[:-1] for row in closure_rows], query_duckdb(data_dir, labels_sql)
    )
    assert all(0 <= row[-1] <= 1 for row in closure_rows)

    answer_rows = collect_rows(jobs.predict_answer_count(spark, data_dir))
    splits_sql = """
        SELECT id, if(answer_count >= 0, if(id % 5 = 0, 'test', 'train'), 'unknown'), answer_count
        FROM questions
    """
    assert_rows_equal(
        [row[:-1] for row in answer_rows], query_duckdb(data_dir, splits_sql)
    )
    assert all(0 <= row[-1] < math.inf for row in answer_rows)


@pytest.mark.parametrize(
    ("predict", "label", "other_value"),
    [
        (outcomes.closure_probabilities, "closed_date", "creation_date"),
        (outcomes.answer_estimates, "answer_count", "99"),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, small_dir, predict, label, other_value
):
    questions_df, tags_df = current_extract(spark, small_dir)
    altered_label = when(outcomes.held_out(), expr(other_value)).otherwise(col(label))
    before, after = (
        {row[0]: row[-1] for row in collect_rows(predict(df, tags_df))}
        for df in (questions_df, questions_df.withColumn(label, altered_label))
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize(
    ("closed_date", "expected"), [("timestamp(NULL)", 0.0), ("now()", 1.0)]
)
def test_closure_model_handles_single_class(spark, small_dir, closed_date, expected):
    questions_df, tags_df = current_extract(spark, small_dir)
    single_class_df = questions_df.withColumn("closed_date", expr(closed_date))
    scored_df = outcomes.closure_probabilities(single_class_df, tags_df)
    assert collect_rows(scored_df.select("p_closed").distinct()) == [(expected,)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_forecast_covers_known_tags_and_beats_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(
        {
            (tag, month): n
            for tag, month, n in query_duckdb(data_dir, MONTHLY_TAG_COUNTS_SQL)
        }
    )
    ((latest_date,),) = query_duckdb(
        data_dir, "SELECT max(creation_date) FROM questions"
    )
    first_month = latest_date.year * 12 + latest_date.month - 2 if latest_date else 0
    rows = [
        (tag, month_start.year * 12 + month_start.month, actual, predicted)
        for tag, month_start, actual, predicted in collect_rows(
            jobs.forecast_tag_volume(spark, data_dir)
        )
    ]
    known_tags = {tag for tag, month in counts if month < first_month}
    forecast_months = range(first_month, first_month + 3)
    expected = [
        (tag, month, counts[tag, month])
        for tag in known_tags
        for month in forecast_months
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)
    if folder == "medium_dir":
        sse = sum((predicted - actual) ** 2 for *_, actual, predicted in rows)
        assert sse < sum(
            (counts[tag, first_month - 1] - actual) ** 2 for tag, _, actual, _ in rows
        )


def test_backtest_has_no_lookahead_bias(spark, small_dir):
    questions_df, tags_df = current_extract(spark, small_dir)
    backtest_df = forecast.tag_volume_forecast(questions_df, tags_df).drop("actual")
    history_df = questions_df.where(
        col("creation_date") < backtest_df.agg(F.min("month_start")).first()[0]
    )
    forecast_df = forecast.tag_volume_forecast(history_df, tags_df, backtest=False)
    assert_rows_equal(forecast_df.drop("actual"), collect_rows(backtest_df))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    recommendations = defaultdict(list)
    for owner, tag, is_holdout in query_duckdb(data_dir, OWNER_TAGS_SQL):
        (holdout_tags if is_holdout else train_tags)[owner].add(tag)
    for owner, *recommendation in sorted(
        collect_rows(jobs.recommend_tags_to_owners(spark, data_dir))
    ):
        recommendations[owner].append(recommendation)
    owner_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(owner_counts, key=lambda tag: (-owner_counts[tag], tag))

    assert recommendations.keys() <= train_tags.keys()
    hits = baseline_hits = 0
    for owner, seen_tags in train_tags.items():
        unseen_tags = [tag for tag in popular_tags if tag not in seen_tags]
        tags = {tag for _, tag, _ in recommendations[owner]}
        affinities = [affinity for *_, affinity in recommendations[owner]]
        assert [rank for rank, *_ in recommendations[owner]] == list(
            range(1, len(tags) + 1)
        )
        assert len(tags) == min(10, len(unseen_tags)) and tags <= set(unseen_tags)
        assert affinities == sorted(affinities, reverse=True)
        hits += bool(tags & holdout_tags[owner])
        baseline_hits += bool(set(unseen_tags[:10]) & holdout_tags[owner])
    if folder == "medium_dir":
        assert hits > 1.1 * baseline_hits


@pytest.mark.parametrize("folder", ["small_dir", "large_dir", "awkward_dir"])
def test_segments_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(jobs.segment_owners(spark, data_dir))
    features_sql = """
        SELECT owner_user_id, count(*) AS n, count(closed_date) / n,
               count(*) FILTER (score > 0) / n, count(*) FILTER (answer_count > 0) / n
        FROM questions WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
    """
    assert_rows_equal([row[:-1] for row in rows], query_duckdb(data_dir, features_sql))
    features = np.array([[math.log(row[1]), *row[2:5]] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("n_owners", [0, 1, 3])
def test_clustering_handles_fewer_owners_than_segments(spark, n_owners):
    questions_df = spark.range(n_owners).selectExpr(
        "id AS owner_user_id",
        "timestamp(NULL) AS closed_date",
        "id AS score",
        "0 AS answer_count",
    )
    segment_by_owner = dict(
        collect_rows(
            segments.cluster_owners(questions_df).select("owner_user_id", "segment")
        )
    )
    assert len(segment_by_owner) == n_owners
    assert len(set(segment_by_owner.values())) == min(n_owners, 2)


def test_clustering_raises_when_not_converged(spark, small_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.cluster_owners(
            current_extract(spark, small_dir)[0], restarts=1, max_steps=1
        )
