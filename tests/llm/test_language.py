"""Test language identification against brute-force segmentation and on a holdout set."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from askmart.llm import jobs
from askmart.llm.language import identify_languages, train_language_model
from askmart.llm.segmentation import UNIT_BYTES, PieceVocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
    write_corpus,
)
from tests.support import assert_rows_equal

VOCABULARY = PieceVocabulary(
    [b"ab", b"ba", b"aba", b"abab", b"bbb", b" a", "é".encode()]
)
WORDS = ["a", "abab", "ababbbaba", "bb", "éa", " ab", ""]
LANG_SCHEMA_SUFFIX = ", lang string"


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 3).T


def test_forward_sums_over_all_segmentations(probabilities):
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in segmentations(word.encode())
        )
        for word in WORDS
    ]
    scores = VOCABULARY.log_likelihoods(pa.array(WORDS), probabilities)
    np.testing.assert_allclose(scores, np.log(expected))


def test_scores_long_word_without_truncation(probabilities):
    unit = "ab" * (UNIT_BYTES // 2)
    unit_score, suffix_score, long_word_score = VOCABULARY.log_likelihoods(
        pa.array([unit, "bbb", unit * 5000 + "bbb"]), probabilities
    )
    np.testing.assert_allclose(long_word_score, 5000 * unit_score + suffix_score)


def test_expected_piece_counts_match_brute_force(probabilities):
    models = np.arange(len(WORDS)) % 3
    counts = np.arange(len(WORDS)) + 1
    expected = np.zeros(probabilities.shape)
    expected_log_likelihood = 0.0
    for word, model, count in zip(WORDS, models, counts):
        word_segmentations = list(segmentations(word.encode()))
        likelihoods = [
            probabilities[piece_ids, model].prod() for piece_ids in word_segmentations
        ]
        expected_log_likelihood += count * math.log(sum(likelihoods))
        for piece_ids, likelihood in zip(word_segmentations, likelihoods):
            np.add.at(
                expected[:, model], piece_ids, count * likelihood / sum(likelihoods)
            )
    piece_counts, log_likelihood = VOCABULARY.expected_uses(
        pa.array(WORDS), models, counts, probabilities
    )
    np.testing.assert_allclose(piece_counts, expected)
    assert log_likelihood == pytest.approx(expected_log_likelihood)


def test_handles_edge_cases_and_scores_full_text(spark):
    labelled = [
        (1, random_text(1, 300, "ab"), "ab"),
        (None, random_text(2, 300, "xyzé"), "xy"),
    ]
    labelled += [
        (3, None, "no text"),
        (4, "123", "no letter"),
        (5, random_text(3, 50, "q"), None),
    ]
    model = train_language_model(
        add_conflicting_columns(
            make_documents(spark, labelled * 2, LANG_SCHEMA_SUFFIX)
        ),
        VOCABULARY,
    )
    assert model.languages == ["ab", "xy"]

    rows = [
        (1, "ABBA, 12 baba!"),
        (2, f"{random_text(4, 20_000, 'ab')} {random_text(5, 80_000, 'xyz')}"),
    ]
    rows += [(3, "12 + 3 = ?"), (None, "é"), (None, "é"), *EDGE_CASE_ROWS[:3]]
    result = identify_languages(
        add_conflicting_columns(make_documents(spark, rows), "score"), model
    )
    actual = check_conflicts_and_collect(result, "doc_id", "lang_pred", "score")
    expected = [(1, "ab", 1.0), (2, "xy", 1.0), (None, "xy", 1.0), (None, "xy", 1.0)]
    expected += [(doc_id, "und", 0.0) for doc_id in (3, 901, 902, 903)]
    assert_rows_equal([(*row[:2], round(row[2], 2)) for row in actual], expected)


def test_breaks_ties_alphabetically(spark):
    labelled = make_documents(
        spark, [(1, "abab", "second"), (2, "abab", "first")], LANG_SCHEMA_SUFFIX
    )
    result = identify_languages(labelled, train_language_model(labelled, VOCABULARY))
    assert_rows_equal(result.select("lang_pred", "score"), [("first", 0.5)] * 2)


def test_job_excludes_holdout_documents_from_training(spark, tmp_path):
    holdout_ids = [n for n in range(30) if zlib.crc32(str(n).encode()) % 5 == 0]
    rows = [
        (n, "some text", "hidden" if n in holdout_ids else None, None, 9)
        for n in range(30)
    ]
    result = jobs.language_id(spark, write_corpus(spark, tmp_path, documents=rows))
    assert_rows_equal(result, [(n, n in holdout_ids, "und", 0.0) for n in range(30)])


def test_holdout_accuracy(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    holdout_rows = jobs.language_id(spark, medium_dir).where("held_out").collect()
    assert len(holdout_rows) > 100
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in holdout_rows])
        > 0.97
    )
