"""Remove duplicate passages from a corpus using difference-cover sampling.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period (Burkhardt and Kärkkäinen, 2003). Two
identical windows therefore share a shorter word n-gram, an *anchor*, at a cover position in both.

1. Hash anchors at cover positions only, and keep those that occur more than once.
2. Expand each repeated anchor to the windows that contain it, and compare them by 128-bit hash.
3. Remove the words covered by duplicate windows.

Both comparisons group by hash instead of comparing occurrences pairwise, so the cost is linear in
corpus size regardless of how often a passage repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, count, xxhash64

from askmart.llm.arrays import (
    range_coverage_mask,
    offsets_to_parent_indices,
    slice_batches,
    unpack_lists,
)
from askmart.llm.columns import (
    WORD,
    expand_struct,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.scratch import materialise
from askmart.llm.words import EncodedWords
from askmart.operators.joins import null_safe_join

# Period -> perfect difference set, which is the smallest difference cover for that period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# The text hash disambiguates rows with duplicate or null IDs.
_KEY_COLUMNS = ["doc_id", "text_hash"]
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, text_hash bigint, position int, repeats_nearby boolean"
)
_HASH_COLUMNS = ["high", "low"]
_REMOVAL_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, rest string"
_WORD_WITH_TRAILING_SPACE = re.compile(rf"{WORD}\s*".encode())


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Duplicates are detected on the
    original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (word positions, end
    exclusive) and ``kept_text``, which preserves each remaining word's trailing whitespace.

    Long texts are not truncated. Texts that are null, empty or shorter than the window are returned
    unchanged. Each row is a separate document regardless of ``doc_id``, so duplicate rows count as
    repeats of each other.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    # A longer period gives fewer but shorter anchors, which produce more false positives.
    period = max(
        period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) >= window
    )
    keyed_docs = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "text_hash", xxhash64("text")
    )
    texts = keyed_docs.select(col("doc_id").cast("bigint"), "text_hash", "text")

    repeated_anchors = _find_repeated_positions(
        texts, partial(_hash_anchors, window, period), halves=1
    )
    candidate_docs = materialise(
        null_safe_join(texts, repeated_anchors, _KEY_COLUMNS, "inner")
    )
    repeated_windows = _find_repeated_positions(
        candidate_docs, partial(_hash_windows_around_anchors, window, period), halves=2
    )

    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return _remove_windows(texts, starts, window)

    results = null_safe_join(keyed_docs, repeated_windows, _KEY_COLUMNS).select(
        "*", expand_struct(remove_windows_udf("text", "positions"))
    )
    results = results.withColumns(
        {"removed_spans": col("spans"), "kept_text": coalesce("rest", "text")}
    )
    return restore_passthrough_columns(
        results, docs, "n_words", "n_removed", "removed_spans", "kept_text"
    )


def _find_repeated_positions(
    texts: DataFrame, hash_batch: partial, halves: int
) -> DataFrame:
    """Return each document's ``positions`` of n-grams whose hash occurs more than once."""
    hash_columns = _HASH_COLUMNS[:halves]
    schema = ", ".join(
        [_OCCURRENCE_SCHEMA, *[f"{name} bigint" for name in hash_columns]]
    )
    occurrences = texts.mapInArrow(
        lambda batches: map(hash_batch, slice_batches(batches)), schema
    )
    with_counts = occurrences.withColumn(
        "n", count("*").over(Window.partitionBy(*hash_columns))
    )
    duplicates = with_counts.where(col("repeats_nearby") | (col("n") > 1))
    return materialise(
        duplicates.groupBy(*_KEY_COLUMNS).agg(
            collect_set("position").alias("positions")
        )
    )


def _hash_anchors(window: int, period: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = EncodedWords.of(batch["text"])
    anchor_length = window - period + 1
    text_indices, positions = words.windows(anchor_length)
    is_anchor = np.isin(positions % period, DIFFERENCE_COVERS[period]) & (
        words.counts[text_indices] >= window
    )
    return _hash_occurrences(
        batch,
        words,
        text_indices[is_anchor],
        positions[is_anchor],
        anchor_length,
        halves=1,
    )


def _hash_windows_around_anchors(
    window: int, period: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = EncodedWords.of(batch["text"])
    anchors, offsets = unpack_lists(batch["positions"])
    text_starts = words.offsets[offsets_to_parent_indices(offsets)]
    earliest_starts = np.maximum(anchors - period + 1, 0)
    contains_anchor = range_coverage_mask(
        len(words.codes), text_starts + earliest_starts, text_starts + anchors + 1
    )
    text_indices, positions = words.windows(window)
    is_candidate = contains_anchor[words.offsets[text_indices] + positions]
    return _hash_occurrences(
        batch,
        words,
        text_indices[is_candidate],
        positions[is_candidate],
        window,
        halves=2,
    )


def _hash_occurrences(
    batch: pa.RecordBatch,
    words: EncodedWords,
    text_indices: np.ndarray,
    positions: np.ndarray,
    length: int,
    halves: int,
) -> pa.RecordBatch:
    """Hash the n-grams at the given positions and flag duplicates within the batch.

    Only the first occurrence of an n-gram keeps its hash, for matching across batches. The rest are
    known duplicates and are salted to avoid partition skew from common passages.
    """
    starts = words.offsets[text_indices] + positions
    hashes = pd.DataFrame(
        dict(zip(_HASH_COLUMNS, words.hash_runs(starts, starts + length, halves)))
    )
    is_batch_duplicate = hashes.duplicated(keep=False).to_numpy()
    rows_to_salt = np.flatnonzero(is_batch_duplicate)[
        hashes[is_batch_duplicate].duplicated().to_numpy()
    ]
    hashes.loc[rows_to_salt, "high"] += rows_to_salt
    return pa.record_batch(
        {
            **{name: batch[name].take(text_indices) for name in _KEY_COLUMNS},
            "position": positions.astype(np.int32),
            "repeats_nearby": is_batch_duplicate,
            **{name: values.to_numpy() for name, values in hashes.items()},
        }
    )


def _remove_windows(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    """Return each text's word counts, removed spans and remaining text (null if unchanged)."""
    positions, offsets = unpack_lists(starts)
    results = [
        _remove_windows_from_text(text.as_py() or b"", positions[begin:end], window)
        for text, begin, end in zip(texts.cast(pa.large_binary()), offsets, offsets[1:])
    ]
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    count_fields = {"n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(
        results,
        pa.struct({**count_fields, "spans": pa.list_(span_type), "rest": pa.string()}),
    )


def _remove_windows_from_text(text: bytes, starts: np.ndarray, window: int) -> tuple:
    if not len(starts):
        return len(text.split()), 0, [], None
    words = _WORD_WITH_TRAILING_SPACE.findall(text)
    is_removed = range_coverage_mask(len(words), starts, starts + window)
    remaining_text = b"".join(
        word for start, end in _mask_to_spans(~is_removed) for word in words[start:end]
    )
    return (
        len(words),
        int(is_removed.sum()),
        list(_mask_to_spans(is_removed)),
        remaining_text.rstrip(),
    )


def _mask_to_spans(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return zip(boundaries[::2], boundaries[1::2])
