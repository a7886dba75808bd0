"""A text classifier that predicts a posterior over domains, trained from a table of labels.

The model is a softmax regression on text statistics and counts of keywords (``cues``), the terms
most typical of a domain. It is fitted on a bounded sample of labelled documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from askmart.llm.arrays import pack_lists, slice_batches, make_text_udf, unpack_lists
from askmart.llm.columns import (
    expand_struct,
    null_to_empty,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.scratch import materialise_with_metrics
from askmart.llm.words import EncodedWords

MAX_EXAMPLES = 10_000

_MAX_KEYWORDS = 10_000
# Minimum z-score of a keyword's document frequency in its domain, relative to chance.
_MIN_KEYWORD_SCORE = 4.0
# A keyword is strong if at least this share of the documents containing it belong to its domain.
_STRONG_KEYWORD_SHARE = 0.9
_RIDGE_PENALTY = 0.3
_MAX_NEWTON_STEPS = 100
_KEYWORD_SCORE_SCHEMA = "struct<domain: string, surprise: double, is_strong: boolean>"


@dataclass(frozen=True)
class DomainClassifier:
    """A softmax classifier. ``weights`` has one row per feature and one column per domain."""

    domains: list[str]
    cues: list[list[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the word count and domain posterior of each text."""
        words = EncodedWords.of(texts)
        posteriors = _softmax(_extract_features(words, self.cues) @ self.weights)
        columns = [pa.array(words.counts), _matrix_to_list_array(posteriors)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posterior"])


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Train on a hash-based sample of at most ``max_examples`` ``(doc_id, domain)`` labels.

    Labels that are null, outside ``domains`` or have no matching document are ignored. Labels and
    documents are deduplicated. The classifier covers only the ``domains`` that have an example; if
    there are no examples, it predicts a uniform distribution over all of them.
    """
    labels = (
        labels.select("doc_id", "domain").where(col("domain").isin(*domains)).distinct()
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "domain").limit(max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "domain").agg(
        F.max(null_to_empty("text")).alias("text")
    )
    examples, *counts = materialise_with_metrics(
        examples, *[count_if(col("domain") == domain) for domain in domains]
    )
    domain_counts = {domain: count for domain, count in zip(domains, counts) if count}
    if not domain_counts:
        n_features = _extract_features(EncodedWords.of(pa.array([""])), []).shape[1]
        return DomainClassifier(list(domains), [], np.zeros((n_features, len(domains))))

    keyword_groups = _select_keywords(examples, domain_counts)
    features_udf = make_text_udf(
        lambda texts: _matrix_to_list_array(
            _extract_features(EncodedWords.of(texts), keyword_groups)
        ),
        "array<double>",
    )
    table = examples.select(
        "doc_id", "domain", features_udf("text").alias("features")
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    features = unpack_lists(table["features"].combine_chunks())[0].reshape(
        len(table), -1
    )
    targets = np.eye(len(domain_counts))[
        pc.index_in(table["domain"], pa.array(list(domain_counts))).to_numpy()
    ]
    return DomainClassifier(
        list(domain_counts), keyword_groups, _fit_softmax(features, targets)
    )


def with_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``n_tokens`` (word count) and ``posterior``, in the order of ``classifier.domains``.

    Texts are not truncated, and null text is treated as empty.
    """
    predict_udf = make_text_udf(
        classifier.predict, "n_tokens bigint, posterior array<double>"
    )
    predictions = alias_passthrough_columns(docs, "text").select(
        "*", expand_struct(predict_udf("text"))
    )
    return restore_passthrough_columns(predictions, docs, "n_tokens", "posterior")


def _select_keywords(
    examples: DataFrame, domain_counts: dict[str, int]
) -> list[list[str]]:
    """Select the terms overrepresented in each domain, grouped into strong and weak keywords."""

    def extract_distinct_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = EncodedWords.of(batch["text"]).as_terms()
        row_indices, codes, _ = terms.tally(np.arange(len(batch)))
        columns = [batch["domain"].take(row_indices), terms.distinct.take(codes)]
        return pa.record_batch(columns, ["domain", "term"])

    terms = examples.mapInArrow(
        lambda batches: map(extract_distinct_terms, slice_batches(batches)),
        "domain string, term string",
    )
    scores = []
    for domain, count in domain_counts.items():
        prior = count / sum(domain_counts.values())
        n_total = F.count("*")
        n_in_domain = count_if(col("domain") == domain)
        # Add 1 to the variance so that rare terms do not get inflated scores.
        z_score = (n_in_domain - n_total * prior) / sqrt(
            n_total * prior * (1 - prior) + 1
        )
        is_strong = n_in_domain >= _STRONG_KEYWORD_SHARE * n_total
        scores.append(
            struct(lit(domain), z_score, is_strong).cast(_KEYWORD_SCORE_SCHEMA)
        )
    term_scores = terms.groupBy("term").agg(array(*scores).alias("scores"))
    term_scores = term_scores.select("term", inline("scores")).where(
        col("surprise") >= _MIN_KEYWORD_SCORE
    )
    top_terms = term_scores.orderBy(desc("surprise"), "term", "domain").take(
        _MAX_KEYWORDS
    )
    group_keys = sorted({(row.domain, row.is_strong) for row in top_terms})
    return [
        [row.term for row in top_terms if (row.domain, row.is_strong) == key]
        for key in group_keys
    ]


def _extract_features(
    words: EncodedWords, keyword_groups: list[list[str]]
) -> np.ndarray:
    """Build one feature row per text: an intercept, text statistics and keyword hits per group."""
    terms = words.as_terms()
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    row_indices, codes, _ = terms.tally(np.arange(n_texts))

    def mean_per_text(encoded: EncodedWords, values: pa.Array) -> np.ndarray:
        return encoded.sum_per_text(values.to_numpy(zero_copy_only=False)) / n_words

    mean_term_length = mean_per_text(terms, pc.utf8_length(terms.distinct))
    base_features = [
        np.ones(n_texts),
        np.log(n_words),
        10 / np.sqrt(n_words),
        np.log(n_words / np.maximum(np.bincount(row_indices, minlength=n_texts), 1)),
        np.log1p(mean_term_length),
        np.log1p(
            np.abs(
                mean_per_text(words, pc.utf8_length(words.distinct)) - mean_term_length
            )
        ),
        mean_per_text(words, pc.utf8_is_upper(words.distinct)),
        mean_per_text(terms, pc.equal(terms.distinct, "")),
    ]
    keyword_masks = (
        pc.is_in(terms.distinct, pa.array(group)).to_numpy(False)
        for group in keyword_groups
    )
    keyword_counts = [
        np.bincount(row_indices[mask[codes]], minlength=n_texts)
        for mask in keyword_masks
    ]
    return np.column_stack(
        [*base_features, *map(np.log1p, keyword_counts), *map(np.sign, keyword_counts)]
    )


def _fit_softmax(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge-penalised softmax regression weights using Newton's method with backtracking."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = (
            np.logaddexp.reduce(logits, axis=1).sum() - (logits * targets).sum()
        )
        return cross_entropy + _RIDGE_PENALTY / 2 * (weights**2).sum()

    classes = range(targets.shape[1])
    weights = np.zeros((features.shape[1], len(classes)))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _softmax(features @ weights)
        gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * weights
        jacobian = [
            [probs[:, i] * ((i == j) - probs[:, j]) for j in classes] for i in classes
        ]
        hessian = np.block(
            [[(features.T * entry) @ features for entry in row] for row in jacobian]
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(weights.size), gradient.ravel("F")
        )
        step = step.reshape(weights.shape, order="F")
        if (step * gradient).sum() < 1e-6 * len(features):
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError(f"the classifier did not converge in {_MAX_NEWTON_STEPS} steps")


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pack_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
