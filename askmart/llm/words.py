"""Dictionary-encode the words in a batch of texts, so tasks process each distinct word once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from askmart.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, splitmix64

# The odd bases of two independent rolling hashes modulo 2^64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the words. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def as_terms(self) -> EncodedWords:
        """Lowercase each word and strip non-letter characters. The resulting terms may be empty."""
        terms = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), r"[^\pL\pM]+", ""
        )
        encoded = terms.dictionary_encode()
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        sums = np.zeros(len(self.counts))
        non_empty = np.flatnonzero(self.counts)
        sums[non_empty] = np.add.reduceat(
            values[self.codes], self.offsets[non_empty], dtype=float
        )
        return sums

    def tally(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count words by group, given a group ID per text. Return group IDs, codes and counts."""
        vocab_size = max(len(self.distinct), 1)
        pair_keys = (
            np.repeat(group_ids.astype(np.int64), self.counts) * vocab_size + self.codes
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        return pair_keys // vocab_size, pair_keys % vocab_size, counts

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of each sliding window of ``length`` words."""
        offsets = lengths_to_offsets(np.maximum(self.counts - length + 1, 0))
        text_indices = offsets_to_parent_indices(offsets)
        return text_indices, np.arange(len(text_indices)) - offsets[text_indices]

    def hash_runs(
        self, starts: np.ndarray, ends: np.ndarray, halves: int = 1
    ) -> list[np.ndarray]:
        """Return one or two 64-bit ``halves`` of a rolling hash of each ``codes[start:end]``.

        The hash depends only on the words and their order, so it is stable across batches.
        """
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8"
        )
        hashes = []
        for half, base in enumerate(_HASH_BASES[:halves]):
            powers, inverse_powers = (
                np.cumprod(np.full(len(self.codes), factor, np.uint64))
                for factor in (base, pow(base, -1, 2**64))
            )
            prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
            np.cumsum(digests[half::2][self.codes] * powers, out=prefix_sums[1:])
            hashes.append(
                splitmix64(
                    (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
                )
            )
        return [values.view(np.int64) for values in hashes]
