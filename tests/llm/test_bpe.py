"""Test BPE encoding and decoding against the ``tokenizers`` library as the reference."""

import hashlib
import os
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askmart.llm import corpus, jobs
from askmart.llm.bpe import (
    BytePairTokenizer,
    decode_tokens,
    encode_and_verify,
    encode_texts,
)
from askmart.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
)
from tests.support import assert_rows_equal, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "ll",
    "a",
    "the",
    "é",
    "×",
]
EDGE_CASE_FRAGMENTS += [
    "1",
    "000",
    ".",
    "=",
    "世",
    "😀",
    "\u088f",
    "<|endoftext|>",
    "<|",
    "\x00",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return corpus.load_bpe_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_forced_cuts_split_long_word_at_token_boundaries(tokenizer, library):
    word = random_text(0, 2000).replace(" ", "")
    split_offsets = tokenizer.forced_cuts(np.frombuffer(word.encode(), np.uint8))
    assert len(split_offsets) > 100
    assert set(split_offsets) <= set(accumulate(map(len, library.encode(word).tokens)))


def test_round_trips_edge_cases_and_long_texts(spark, tokenizer, library):
    long_texts = [
        random_text(1, 50_000),
        random_text(2, 30_000).replace(" ", ""),
        "a" * 100_001,
        " " * 50_000 + "x",
    ]
    rows = [*enumerate(long_texts), *EDGE_CASE_ROWS]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "token_ids", "decoded_text"
    )
    result = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    assert_rows_equal(
        check_conflicts_and_collect(result, "doc_id", "token_ids", "decoded_text"),
        [
            (doc_id, reference_token_ids(library, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_encode_and_verify_returns_token_ids_and_round_trip_flag(
    spark, tokenizer, library
):
    rows = [(1, f"{random_text(1, 20_000)}<|endoftext|>😀"), *EDGE_CASE_ROWS]
    result = encode_and_verify(
        add_conflicting_columns(make_documents(spark, rows), "round_trips"), tokenizer
    )
    assert_rows_equal(
        check_conflicts_and_collect(result, "doc_id", "token_ids", "round_trips"),
        [(doc_id, reference_token_ids(library, text), True) for doc_id, text in rows],
    )


def test_decode_handles_null_invalid_and_truncated_token_ids(spark, tokenizer, library):
    truncated_ids = reference_token_ids(library, "a😀")[:-1]
    token_id_lists = [None, [], [64, None, -1, 99_999, 50_256], truncated_ids]
    result = decode_tokens(
        create_small_dataframe(spark, zip(token_id_lists), "token_ids array<int>"),
        tokenizer,
    )
    expected = ["", "", "a<|endoftext|>", library.decode(truncated_ids)]
    assert_rows_equal(result.select("decoded_text"), zip(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_matches_reference_in_one_pass_without_shuffle(spark, medium_dir, library):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        expected.append((doc_id, len(ids), *digests))
    result = jobs.bpe_round_trip(spark, medium_dir)
    assert_rows_equal(result, expected)
    plan = get_executed_plan(result)
    assert plan.count("over_slices(") == 1 and "Exchange" not in plan
