"""Tests that the streaming BPE encoder and decoder match the ``tokenizers`` library for any chunking of the input."""

import hashlib
import os
import random
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quakehouse.llm import bpe, queries
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents, make_edge_case_rows

FRAGMENTS = [
    *"ast'!<|>1 \n\t \x1c\x85é😀中",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "the",
    "!" * 19,
    " " * 19,
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE))
    )


def encode_in_chunks(
    encoder: bpe.StreamingEncoder, text: str, chunk_size: int
) -> list[int]:
    encoded_chunks = [
        encoder.feed("".join(chunk)) for chunk in batched(text, chunk_size)
    ]
    return np.concatenate([*encoded_chunks, encoder.feed("", final=True)]).tolist()


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30), st.integers(1, 25))
def test_token_ids_are_independent_of_chunk_boundaries(
    vocabulary, library, fragments, chunk_size
):
    text = "".join(fragments)
    assert (
        encode_in_chunks(bpe.StreamingEncoder(vocabulary), text, chunk_size)
        == library.encode(text).ids
    )


def test_encoding_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0x1000),
        *range(0x1000, 0xD800, 23),
        *range(0xE000, 0x110000, 211),
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}'t" for code_point in code_points
    )
    assert (
        encode_in_chunks(bpe.StreamingEncoder(vocabulary), text, 1000)
        == library.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "=", " ", "-=*", "etaoinsr", "0123456789", "ÃÂ"]
)
def test_encoder_state_stays_bounded_for_long_pretoken(vocabulary, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=6000))
    encoder = bpe.StreamingEncoder(vocabulary)
    ids = []
    for chunk in batched(text, 37):
        ids += encoder.feed("".join(chunk)).tolist()
        assert len(encoder.held) < 20 and len(encoder.unsettled) < vocabulary.window
    assert ids + encoder.feed("", final=True).tolist() == library.encode(text).ids


def test_lookahead_covers_longest_merge_chain():
    merge_chain = [(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert [
        bpe.compute_lookahead(merges) for merges in (merge_chain, merge_chain[::-1], [])
    ] == [3, 1, 0]

    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merge_chain
    ]
    small_vocabulary = bpe.Vocabulary(
        tokens,
        [tuple(map(tokens.index, (a, b, a + b))) for a, b in merge_chain],
        {},
        ".+",
    )
    for fragments in product([b"a", b"b", b"c", b"d", b"abc"], repeat=6):
        stable_ids, remainder = small_vocabulary.settle(b"".join(fragments))
        assert stable_ids + small_vocabulary.merge(remainder) == small_vocabulary.merge(
            b"".join(fragments)
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(100, 260) | st.sampled_from([50256, 60000]), max_size=12),
    st.integers(1, 4),
)
def test_decoding_matches_reference_for_split_and_invalid_utf8(
    vocabulary, library, ids, chunk_size
):
    decoder = bpe.StreamingDecoder(vocabulary)
    text = ""
    for chunk in batched(ids, chunk_size):
        text += decoder.feed(np.array(chunk))
        assert len(decoder.pending) <= 3
    assert text + decoder.feed(np.array([], int), final=True) == library.decode(
        ids, skip_special_tokens=False
    )


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    rows = [*make_edge_case_rows(), (1, "y" * bpe.CHUNK_SIZE)]
    expected = [
        (doc_id, len(ids := library.encode(text or "").ids), ids, text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        bpe.encode_and_decode(documents(spark, rows), vocabulary), expected
    )
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).isEmpty()


def test_encode_and_decode_work_as_column_expressions(spark, vocabulary):
    df = spark.sql(
        "VALUES ('Hi there', array(17250, NULL, -1, 612)), (NULL, NULL) AS rows(text, ids)"
    )
    result_df = df.select(bpe.encode("text", vocabulary), bpe.decode("ids", vocabulary))
    assert_rows_equal(result_df, [([17250, 612], "Hi there"), ([], "")])


def test_token_digests_match_reference(spark, sample_dir, library):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = library.encode(text).ids
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_rows_equal(
        queries.compute_token_digests(spark, sample_dir),
        [build_expected_row(**row) for row in rows],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
