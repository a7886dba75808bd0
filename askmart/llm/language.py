"""Language identification using one unigram subword model per language.

The vocabulary is fixed; only the piece probabilities are learned, by expectation maximisation (EM)
over the word counts of all labelled text. A text's likelihood under a language is marginalised
over all segmentations. Words are lowercased and stripped of non-letter characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from askmart.llm.arrays import slice_batches, make_text_udf
from askmart.llm.columns import (
    expand_struct,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.models import broadcast_model
from askmart.llm.scratch import materialise
from askmart.llm.segmentation import PieceVocabulary
from askmart.llm.words import EncodedWords

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the model that is collected and broadcast.
MAX_LANGUAGES = 500

# Probability mass spread uniformly over all pieces, so that no text has zero likelihood.
_SMOOTHING = 0.01
_MAX_ITERATIONS = 100
_LETTER = r"\pL"


@dataclass(frozen=True)
class LanguageModel:
    """Language ``priors`` and a matrix of piece ``probabilities`` shaped (pieces, languages)."""

    vocabulary: PieceVocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most probable language and its posterior probability for each text."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            terms = EncodedWords.of(texts).as_terms()
            term_log_probs = self.vocabulary.log_likelihoods(
                _prepend_space(terms.distinct), self.probabilities
            )
            log_joint = np.column_stack(
                [terms.sum_per_text(column) for column in term_log_probs.T.copy()]
            )
            log_joint += np.log(self.priors)
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            has_letter = pc.match_substring_regex(texts.fill_null(""), _LETTER)
            valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
            predictions[valid_rows], scores[valid_rows] = (
                odds.argmax(axis=1)[valid_rows],
                1 / odds.sum(axis=1)[valid_rows],
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame, vocabulary: PieceVocabulary, tolerance: float = 0.01
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. Training stops when the relative improvement in log-likelihood is
    at most ``tolerance``. If no rows qualify, the returned model has no languages.
    """
    labelled = (
        labelled.select("lang", "text").dropna().where(col("text").rlike(_LETTER))
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = list(doc_counts)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    probabilities = np.full(
        (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
    )
    if languages:
        term_counts = materialise(_count_terms(labelled, languages))
        probabilities = _run_expectation_maximisation(
            term_counts, vocabulary, probabilities, tolerance
        )
    return LanguageModel(vocabulary, languages, priors, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken by language name, ascending. Rows are scored independently.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )
    predicted = alias_passthrough_columns(docs, "text").select(
        "*", expand_struct(predict_udf("text"))
    )
    return restore_passthrough_columns(predicted, docs, "lang_pred", "score")


def _count_terms(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """Count the occurrences of each term per language index."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = EncodedWords.of(batch["text"]).as_terms()
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        language_ids, term_ids, counts = terms.tally(language_ids)
        term_strings = terms.distinct.take(term_ids)
        return pa.record_batch(
            {"language": language_ids, "term": term_strings, "n": counts}
        )

    partial_counts = labelled.mapInArrow(
        lambda batches: map(count_batch, slice_batches(batches)),
        "language bigint, term string, n bigint",
    )
    return partial_counts.groupBy("language", "term").agg(F.sum("n").alias("n"))


def _run_expectation_maximisation(
    term_counts: DataFrame,
    vocabulary: PieceVocabulary,
    probabilities: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    spark = term_counts.sparkSession
    vocabulary_bc = broadcast_model(spark, vocabulary)
    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        probabilities_bc = broadcast_model(spark, probabilities)
        expected_counts, log_likelihood = _compute_expected_counts(
            term_counts, vocabulary_bc, probabilities_bc
        )
        probabilities_bc.destroy()
        frequencies = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        probabilities = (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(frequencies)
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            vocabulary_bc.destroy()
            return probabilities
        prev_log_likelihood = log_likelihood
    raise RuntimeError(
        f"the language model did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_expected_counts(
    term_counts: DataFrame, vocabulary_bc: Broadcast, probabilities_bc: Broadcast
) -> tuple[np.ndarray, float]:
    """Run one E-step. Spark aggregates the flattened (pieces, languages) count matrix, with one
    extra cell for the log-likelihood."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(probabilities_bc.value.size + 1)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            counts = batch["n"].to_numpy()
            expected_counts, log_likelihood = vocabulary_bc.value.expected_uses(
                _prepend_space(batch["term"]),
                language_ids,
                counts,
                probabilities_bc.value,
            )
            sums += np.append(expected_counts, log_likelihood)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums[cells]})

    cell_totals = (
        term_counts.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    cells, values = (column.to_numpy() for column in cell_totals.toArrow().columns)
    sums = np.bincount(cells, values, probabilities_bc.value.size + 1)
    return sums[:-1].reshape(probabilities_bc.value.shape), sums[-1]


def _prepend_space(terms: pa.Array) -> pa.Array:
    """Prefix non-empty terms with a space, the vocabulary's start-of-word marker."""
    return pc.if_else(
        pc.equal(terms, ""), terms, pc.binary_replace_slice(terms, 0, 0, " ")
    )
