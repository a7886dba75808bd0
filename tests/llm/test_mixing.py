"""Test domain classifier holdout accuracy and the token shares that sampling rates produce."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from askmart.llm import corpus, jobs
from askmart.llm.domains import train_domain_classifier, with_posteriors
from askmart.llm.mixing import Mixture, sample_mixture, fit_sampling_rates
from askmart.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
)
from tests.support import assert_rows_equal

# Synthetic documents, each with a marker word that identifies its domain.
DOMAIN_MARKERS = {"news": "reported", "code": "import", "chat": "hello"}
DOMAINS = ["news"] * 420 + ["code"] * 120 + ["chat"] * 60
ROWS = [
    (n, f"{random_text(n, 20 + n % 90)} {DOMAIN_MARKERS[domain]}")
    for n, domain in enumerate(DOMAINS)
]
LABELS_SCHEMA = "doc_id bigint, domain string"


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [*enumerate(DOMAINS), (0, "news"), (1, None), (2, "other"), (None, "code")]
    docs = make_documents(spark, ROWS + EDGE_CASE_ROWS)
    domains = [*DOMAIN_MARKERS, "unseen"]
    return train_domain_classifier(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), domains, 300
    )


def compute_domain_shares(rows, weight_column):
    token_counts = np.array([row.n_tokens for row in rows])
    weighted_counts = token_counts * [row[weight_column] for row in rows]
    return (
        weighted_counts @ np.array([row.posterior for row in rows]) / token_counts.sum()
    )


def test_posteriors_predict_domain_of_unseen_documents(spark, classifier):
    assert classifier.domains == list(DOMAIN_MARKERS)
    rows = (
        with_posteriors(make_documents(spark, ROWS), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [classifier.domains[np.argmax(row.posterior)] for row in rows] == DOMAINS
    assert [sum(row.posterior) for row in rows] == pytest.approx([1] * len(rows))


def test_rates_meet_targets_and_sample_matches_rates(spark, classifier):
    mixture = Mixture({"news": 2, "code": 2, "chat": 1, "unseen": 5}, size=0.8)
    docs = make_documents(spark, ROWS)
    rows = fit_sampling_rates(docs, classifier, mixture).collect()
    assert compute_domain_shares(rows, "rate") == pytest.approx(
        [0.32, 0.32, 0.16], abs=1e-3
    )
    assert compute_domain_shares(rows, "n_copies") == pytest.approx(
        [0.32, 0.32, 0.16], abs=0.05
    )
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)

    sampled_df = sample_mixture(
        add_conflicting_columns(docs.repartition(5), "rate"), classifier, mixture
    )
    expected = [(row.doc_id, "mine") for row in rows for _ in range(row.n_copies)]
    assert_rows_equal(
        check_conflicts_and_collect(sampled_df, "doc_id", "rate"), expected
    )


def test_infeasible_targets_yield_closest_feasible_rates(spark, classifier, caplog):
    mixture = Mixture({"chat": 1}, max_rate=2.0)
    rows = fit_sampling_rates(
        make_documents(spark, ROWS), classifier, mixture
    ).collect()
    assert {row.rate for row in rows if DOMAINS[row.doc_id] == "chat"} == {2.0}
    assert min(row.rate for row in rows) >= 0
    news_share, code_share, chat_share = compute_domain_shares(rows, "rate")
    assert chat_share > 5 * (news_share + code_share)
    assert "out of reach" in caplog.text


def test_handles_edge_cases_and_long_documents(spark, classifier):
    rows = [*ROWS, *EDGE_CASE_ROWS, (905, f"{random_text(0, 100_000)} import")]
    docs = add_conflicting_columns(make_documents(spark, rows), "posterior", "rate")
    result = fit_sampling_rates(
        docs, classifier, Mixture(dict.fromkeys(DOMAIN_MARKERS, 1))
    )
    actual = check_conflicts_and_collect(
        result, "doc_id", "text", "n_tokens", "rate", "n_copies"
    )
    assert len(actual) == len(rows) == len(set(actual)) + 1
    assert {row[2:] for row in actual if row[0] in (901, 902, 903)} == {(0, 0.0, 0)}
    assert [row[2] for row in actual if row[0] == 905] == [100_001]


def test_rates_are_uniform_without_labels(spark):
    docs = make_documents(spark, ROWS[:20])
    untrained_model = train_domain_classifier(
        docs, create_small_dataframe(spark, [], LABELS_SCHEMA), list(DOMAIN_MARKERS)
    )
    rates_df = fit_sampling_rates(
        docs, untrained_model, Mixture({"news": 8, "code": 1, "chat": 1})
    )
    assert [row.rate for row in rates_df.collect()] == pytest.approx([1.0] * 20)


def test_classifier_holdout_accuracy(spark, large_dir):
    docs = corpus.read_corpus_table(spark, large_dir, "documents")
    is_holdout = col("doc_id") % 4 == 0
    model = corpus.train_mix_classifier(docs.where(~is_holdout), large_dir)
    predictions = (
        with_posteriors(docs.where(is_holdout), model)
        .select("doc_id", "posterior")
        .collect()
    )
    labels = {
        doc_id: "toxic" if toxic else "high_quality" if quality else "low_quality"
        for doc_id, quality, toxic in read_table_rows(
            large_dir, "labels", "doc_id", "quality", "toxic"
        )
    }
    is_correct = [
        model.domains[np.argmax(posterior)] == labels[n]
        for n, posterior in predictions
        if n in labels
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) > 0.9


def test_job_matches_training_mix_weights(spark, large_dir):
    rates_pdf = jobs.domain_mixing(spark, large_dir).toArrow().to_pandas()
    for domain, weight in corpus.TRAINING_MIX.weights.items():
        expected_tokens = (
            rates_pdf.rate * rates_pdf.n_tokens * rates_pdf[f"p_{domain}"]
        ).sum()
        assert expected_tokens / rates_pdf.n_tokens.sum() == pytest.approx(
            weight, abs=1e-3
        )
