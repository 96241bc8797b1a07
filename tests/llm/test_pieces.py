"""Tests for the BPE merge implementation against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from peakcast.llm import queries
from peakcast.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    normalize_rows,
    sample_rows,
    write_corpus,
)
from tests.support import create_df, collect_sorted

FRAGMENTS = [" ", "   ", "▁", "a", "aaa", "the", "ing", "\n", "-", "===="]
FRAGMENTS += ["<s>", "<unk>", "<0x41>", "é", "🙂", "12", ".”"]


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(Path(model_path).read_bytes())


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "international", "a\x00", "é🙂"])
def test_merges_match_sentencepiece_for_short_and_long_words(codec, library, unit):
    texts = [(unit * 40)[:length] for length in range(40)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_check_raises_on_mismatched_token_ids(codec):
    with pytest.raises(ValueError, match="differ"):
        codec.check(pa.array(["one text"]), codec.encode(pa.array(["another text"])))


def test_digests_match_sentencepiece_for_sample_corpus_and_edge_cases(
    spark, library, sample_tables, tmp_path
):
    def compute_digests(doc_id, text):
        token_ids = library.encode(text or "")
        texts = ",".join(map(str, token_ids)), library.decode(token_ids)
        return (
            doc_id,
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = [
        *sample_rows(sample_tables, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (-1, "ab" * 100_000),
    ]
    actual_df = queries.piece_round_trips(spark, write_corpus(tmp_path, documents=rows))
    assert normalize_rows(actual_df) == normalize_rows(
        compute_digests(*row) for row in rows
    )


def test_round_trip_preserves_text(spark, model_path):
    decoded_df = decode_pieces(
        encode_pieces(make_documents(spark, EDGE_CASE_ROWS), model_path), model_path
    )
    assert normalize_rows(decoded_df) == normalize_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_null_token_ids_are_skipped(spark, library, model_path):
    encoded_df = create_df(
        spark,
        [(1, None), (2, []), (3, [None, *library.encode("word")])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_sorted(decode_pieces(encoded_df, model_path)) == [
        (1, ""),
        (2, ""),
        (3, "word"),
    ]
