"""Test the BPE transducer against tiktoken and the UTF-8 stream decoder against Python's codec."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tarjetero.llm import plans
from tarjetero.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from tarjetero.llm.transducer import BpeTransducer, Utf8StreamDecoder
from tarjetero.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_rows, read_stored_rows

BYTE_RANKS = {bytes((byte,)): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff"


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(plans.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected(tokenizer):
    return make_tiktoken_encoder(tokenizer.ranks)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text(" \n\t'stlea1.é 　\x1c\x85\x00中😀\u088f\U00011de0"), max_size=4)
)
def test_batch_encoding_matches_tiktoken(tokenizer, expected, texts):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_code_point(tokenizer, expected):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    actual_ids = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, actual_ids) if ids != expected(text)] == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert Tokenizer(ranks).encode(pa.array([text])).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


@pytest.mark.parametrize("unit", ["a", "the", " ", "=", "ção"])
def test_lookahead_stays_bounded_for_long_pieces(tokenizer, expected, unit):
    _, emitted_ids = BpeTransducer(tokenizer.ranks).feed(0, unit.encode() * 3000)
    expected_ids = expected(unit * 3000)
    assert (
        emitted_ids == expected_ids[: len(emitted_ids)]
        and len(expected_ids) - len(emitted_ids) <= 8
    )


def test_state_cache_eviction_does_not_change_output(tokenizer, expected):
    transducer = BpeTransducer(tokenizer.ranks, max_moves=5)
    pieces = [" thereunder", "thereabouts" * 9]
    for _ in range(2):
        assert transducer.encode(pa.array(pieces)).to_pylist() == list(
            map(expected, pieces)
        )


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder, chunks = Utf8StreamDecoder(), list(map(bytes, chunks))
    texts = [
        *(decoder.feed(chunk).decode() for chunk in chunks),
        decoder.finish().decode(),
    ]
    assert "".join(texts) == b"".join(chunks).decode(errors="replace")


def test_decode_stream_buffers_incomplete_characters():
    chunks = [[0x61, 0xC3], [0xA9], [0xC3]]
    assert list(Tokenizer(BYTE_RANKS).decode_stream(chunks)) == ["a", "é", "", "�"]


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "é" * 30_000,
        generate_text(random.Random(4), 800_000),
    ]
    rows = [*enumerate(texts), (1, ""), (None, "no id")]
    decoded_rows = decode_tokens(
        encode_texts(documents(spark, rows), tokenizer), tokenizer
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        expected_ids = expected(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded_text) == (
            expected_ids,
            len(expected_ids),
            row.text or "",
        )


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(spark):
    rows = [(None,), ([],), ([97, None, -5, 256, 0xC3],)]
    decoded_df = decode_tokens(
        create_small_df(spark, rows, "token_ids ARRAY<INT>"), Tokenizer(BYTE_RANKS)
    )
    assert_rows(decoded_df.select("decoded_text"), [("",), ("",), ("a" + "�" * 4,)])
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(x'61FF') AS text")
    assert encode_texts(invalid_df, Tokenizer(BYTE_RANKS)).first().token_ids == list(
        "a�".encode()
    )


def test_handles_empty_input_and_clashing_columns(spark, tokenizer):
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
    docs_df = with_clashing_columns(
        documents(spark, [(1, None)]), "token_ids", "decoded_text"
    )
    assert_extra_columns_preserved(
        decode_tokens(encode_texts(docs_df, tokenizer), tokenizer)
    )


def test_job_matches_tiktoken(spark, corpus, expected):
    docs = [(row[0], row[1] or "") for row in read_stored_rows(corpus, "documents")]
    encoded_docs = [(doc_id, text, expected(text)) for doc_id, text in docs]
    assert_rows(
        plans.bpe_round_trip(spark, corpus),
        [
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for doc_id, text, ids in encoded_docs
        ],
    )
