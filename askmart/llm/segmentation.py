"""Marginalise over all segmentations of a word into pieces from a fixed subword vocabulary.

Under a unigram model, a word's probability is the sum over its segmentations of the product of the
piece probabilities. The forward algorithm computes that sum, and forward-backward computes the
expected count of each piece (Kudo, 2018). Both are vectorised across words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from askmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    unpack_bytes,
)

# Longer words are split into units of at most this many bytes to prevent numerical underflow.
UNIT_BYTES = 32
_CELLS_PER_BATCH = 2_000_000


class _Arcs(NamedTuple):
    """Lattice arcs for bytes ``[start, end)``: the units that match a piece, and the piece IDs."""

    start: int
    end: int
    units: np.ndarray
    pieces: np.ndarray


class _Lattice(NamedTuple):
    """Lattice for a batch of units: their word indices, byte lengths and arcs sorted by start."""

    words: np.ndarray
    lengths: np.ndarray
    arcs: list[_Arcs]


class PieceVocabulary:
    """Trie of byte strings with IDs assigned in sorted order. Includes all 256 single bytes."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *[bytes([byte]) for byte in range(256)]} - {b""})
        prefixes = sorted(
            {piece[: end + 1] for piece in self.pieces for end in range(len(piece))}
        )
        # Each trie state is the index of a prefix; the root is -1.
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes], -1)}
        self._steps = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_of_state = np.full(len(prefixes), -1)
        self._piece_of_state[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    @classmethod
    def from_ranks_file(cls, path: str) -> PieceVocabulary:
        """Load a tiktoken ranks file, in which each line starts with a Base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls(base64.b64decode(line.split()[0]) for line in lines if line)

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods marginalised over segmentations, shaped ``(n_words, n_models)``.

        ``probabilities`` has shape ``(n_pieces, n_models)``. An empty word scores 0.
        """
        n_models = probabilities.shape[1]
        scores = np.zeros((len(words), n_models))
        for lattice in self._lattices(words, n_models):
            forward = np.zeros((UNIT_BYTES + 1, len(lattice.words), n_models))
            forward[0] = 1
            for start, end, units, pieces in lattice.arcs:
                forward[end][units] += forward[start][units] * probabilities[pieces]
            totals = forward[lattice.lengths, np.arange(len(lattice.words))]
            np.add.at(scores, lattice.words, np.log(totals))
        return scores

    def expected_uses(
        self,
        words: pa.Array,
        model_indices: np.ndarray,
        word_counts: np.ndarray,
        probabilities: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Return the expected piece counts per model and the total log-likelihood.

        Each word is weighted by ``word_counts`` and segmented using the column of
        ``probabilities`` given by ``model_indices``.
        """
        expected_counts = np.zeros(probabilities.size)
        log_likelihood = 0.0
        flat_probs = probabilities.ravel()
        for lattice in self._lattices(words, 2):
            unit_models, unit_counts = (
                model_indices[lattice.words],
                word_counts[lattice.words],
            )
            flat_indices = [
                pieces * probabilities.shape[1] + unit_models[u]
                for *_, u, pieces in lattice.arcs
            ]
            forward, backward = np.zeros((2, UNIT_BYTES + 1, len(unit_models)))
            forward[0] = 1
            for (start, end, units, _), indices in zip(lattice.arcs, flat_indices):
                forward[end][units] += forward[start][units] * flat_probs[indices]
            final_states = lattice.lengths, np.arange(len(unit_models))
            log_likelihood += unit_counts @ np.log(forward[final_states])
            backward[final_states] = unit_counts / forward[final_states]
            for (start, end, units, _), indices in zip(
                lattice.arcs[::-1], flat_indices[::-1]
            ):
                suffix_weights = backward[end][units] * flat_probs[indices]
                backward[start][units] += suffix_weights
                np.add.at(
                    expected_counts, indices, forward[start][units] * suffix_weights
                )
        return expected_counts.reshape(probabilities.shape), float(log_likelihood)

    def _lattices(self, words: pa.Array, values_per_byte: int) -> Iterator[_Lattice]:
        data, offsets = unpack_bytes(words)
        unit_offsets = lengths_to_offsets(
            (np.diff(offsets) + UNIT_BYTES - 1) // UNIT_BYTES
        )
        word_indices = offsets_to_parent_indices(unit_offsets)
        unit_starts = (
            offsets[word_indices]
            + (np.arange(len(word_indices)) - unit_offsets[word_indices]) * UNIT_BYTES
        )
        lengths = np.minimum(offsets[word_indices + 1] - unit_starts, UNIT_BYTES)
        batch_size = max(_CELLS_PER_BATCH // (UNIT_BYTES * values_per_byte), 1)
        for batch_start in range(0, len(word_indices), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            arcs = list(self._arcs(data, unit_starts[batch], lengths[batch]))
            yield _Lattice(word_indices[batch], lengths[batch], arcs)

    def _arcs(
        self, data: np.ndarray, unit_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_Arcs]:
        """Yield arcs by traversing the trie from each start offset until no unit matches."""
        for start in range(lengths.max()):
            units = np.flatnonzero(lengths > start)
            end = start
            states = np.full(len(units), -1)
            while len(units):
                states = self._steps.get_indexer(
                    states * 256 + data[unit_starts[units] + end]
                )
                end += 1
                is_active = states >= 0
                pieces = self._piece_of_state[states]
                is_piece = is_active & (pieces >= 0)
                yield _Arcs(start, end, units[is_piece], pieces[is_piece])
                is_active &= lengths[units] > end
                units = units[is_active]
                states = states[is_active]
