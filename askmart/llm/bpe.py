"""Vectorised byte-level BPE encoding and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is a
forced token boundary between them regardless of context. Texts are split at these boundaries and
at pre-tokenizer word boundaries. The fragments are independent, so they are deduplicated within
each slice and encoded together. A text's token ids are the concatenation of its fragments' ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from tokenizers.pre_tokenizers import ByteLevel

from askmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    make_text_udf,
    unpack_bytes,
    unpack_lists,
)
from askmart.llm.columns import (
    expand_struct,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.models import broadcast_model

_NO_MERGE = np.iinfo(np.int32).max
_SINGLE_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_IDS_PER_BATCH = 1_000_000


def encode_texts(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, matching the tokenizers library's output.

    No tokens are inserted, and there is no padding or truncation. Special tokens in the text map
    to their ids. Null or empty text produces an empty array. Rows are encoded independently,
    without a shuffle.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    encode_udf = make_text_udf(
        lambda texts: broadcast_tokenizer.value.encode(texts), "array<int>"
    )
    encoded = alias_passthrough_columns(docs, "text").select(
        "*", expand_struct(struct(encode_udf("text").alias("token_ids")))
    )
    return restore_passthrough_columns(encoded, docs, "token_ids")


def decode_tokens(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    decoded = alias_passthrough_columns(df, "token_ids").withColumn(
        "decoded_text", decode_udf("token_ids")
    )
    return restore_passthrough_columns(decoded, df, "decoded_text")


def encode_and_verify(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trips``, true if the ids decode to the input.

    Encoding and decoding share one Python worker. Chaining the operators would need two per task.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def encode_and_check_round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        round_trips = pc.equal(
            broadcast_tokenizer.value.decode(ids), texts.fill_null("")
        )
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trips"]
        )

    encode_udf = make_text_udf(
        encode_and_check_round_trip, "token_ids array<int>, round_trips boolean"
    )
    encoded = alias_passthrough_columns(docs, "text").select(
        "*", expand_struct(encode_udf("text"))
    )
    return restore_passthrough_columns(encoded, docs, "token_ids", "round_trips")


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file in the tokenizers library's format."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _bytes_by_character()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }

        self._byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._forced = np.ones((256, 256), bool)
        for byte_pair in {
            pair for token in id_to_bytes.values() for pair in pairwise(token)
        }:
            self._forced[byte_pair] = False

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = sorted(added_tokens.items(), key=lambda item: -len(item[0]))
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._encode_around(texts.fill_null(""), self._specials)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten()
        if len(ids) > _IDS_PER_BATCH and (mid := len(id_lists) // 2):
            return pa.concat_arrays(
                [self.decode(id_lists[:mid]), self.decode(id_lists[mid:])]
            )
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        data, offsets = unpack_bytes(
            self._spellings.take(pc.if_else(in_range, ids, None))
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = pack_bytes(data, offsets[lengths_to_offsets(lengths)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of forced boundaries, which no token can span."""
        return np.flatnonzero(self._forced[data[:-1], data[1:]]) + 1

    def _encode_around(
        self, texts: pa.Array, special_tokens: Sequence[tuple[str, int]]
    ) -> pa.Array:
        """Split on special tokens, encode each segment separately and insert the special ids."""
        if not special_tokens:
            data, offsets = unpack_bytes(texts)
            return _split_and_encode(
                data,
                offsets,
                _ascii_word_boundaries(data, offsets),
                self._encode_chunks,
            )
        (content, special_id), *remaining_tokens = special_tokens
        segments = pc.split_pattern(texts, content)
        ids, offsets = unpack_lists(
            self._encode_around(segments.flatten(), remaining_tokens)
        )
        first_segment_indices = lengths_to_offsets(
            pc.list_value_length(segments).to_numpy()
        )
        n_specials_before = first_segment_indices - np.arange(
            len(first_segment_indices)
        )
        ids = np.insert(ids, np.delete(offsets, first_segment_indices), special_id)
        return pack_lists(ids, offsets[first_segment_indices] + n_specials_before)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(chunks)
        split_points = np.concatenate(
            [self.forced_cuts(data), _unicode_word_boundaries(chunks, offsets)]
        )
        return _split_and_encode(data, offsets, split_points, self._merge)

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Repeatedly apply each fragment's highest-priority merge until no merges remain."""
        data, offsets = unpack_bytes(fragments)
        ids = self._byte_ids[data]
        fragment_indices = offsets_to_parent_indices(offsets)
        positions = np.arange(len(data))
        output_ids = np.full(len(data), -1, np.int32)
        while len(ids):
            is_last = np.append(fragment_indices[1:] != fragment_indices[:-1], True)
            ranks = self._pairs.get_indexer(
                ids.astype(np.int64) << 32 | np.roll(ids, -1)
            )
            ranks[is_last | (ranks < 0)] = _NO_MERGE
            boundaries = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, boundaries[:-1]), np.diff(boundaries)
            )
            is_active = min_ranks != _NO_MERGE
            output_ids[positions[~is_active]] = ids[~is_active]
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[merge_indices] = self._merged_ids[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            ids = ids[is_active]
            fragment_indices = fragment_indices[is_active]
            positions = positions[is_active]
        return pack_lists(
            output_ids[output_ids >= 0], lengths_to_offsets(output_ids >= 0)[offsets]
        )


def _split_and_encode(
    data: np.ndarray,
    offsets: np.ndarray,
    split_points: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Split strings into parts, ``encode`` each distinct part and concatenate ids per string."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[split_points] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pack_bytes(data, boundaries).dictionary_encode()
    ids, id_offsets = unpack_lists(encode(parts.dictionary).take(parts.indices))
    return pack_lists(ids, id_offsets[np.searchsorted(boundaries, offsets)])


def _ascii_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find ASCII word boundaries: after a run of letters and before a word's leading space."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_visible[offsets[offsets < len(data)]] = False
    is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_leading_space = (data[:-1] == ord(" ")) & is_visible[1:]
    return np.concatenate(
        [np.flatnonzero(is_word_end) + 1, np.flatnonzero(is_leading_space)]
    )


def _unicode_word_boundaries(chunks: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Find the remaining word boundaries, which depend on the pre-tokenizer's Unicode tables."""
    texts = chunks.cast(pa.large_string())
    needs_split = pc.invert(pc.match_substring_regex(texts, _SINGLE_WORD)).to_numpy(
        zero_copy_only=False
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    boundaries = []
    for text, position in zip(
        texts.filter(needs_split).to_pylist(), offsets[:-1][needs_split].tolist()
    ):
        # ByteLevel maps each byte to one character, so len(word) is the length in bytes.
        for word, _ in pre_tokenize(text):
            position += len(word)
            boundaries.append(position)
    return np.array(boundaries, np.int64)


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), leftmost first."""
    is_run_start = np.diff(pair_indices, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, pair_indices, 0))
    return pair_indices[(pair_indices - run_starts) % 2 == 0]


def _bytes_by_character() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Visible bytes keep their own code point. The rest are assigned in order starting at U+0100.
    """
    alphabet = sorted(ByteLevel.alphabet())
    visible_bytes = [ord(character) for character in alphabet if ord(character) < 256]
    return dict(
        zip(alphabet, visible_bytes + sorted(set(range(256)) - set(visible_bytes)))
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
