"""Test Simple-8b round trips and compare token files with the output of the tokenizers library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peakcast.llm import queries
from peakcast.llm.batches import WordCache, split_words
from peakcast.llm.simple8b import BLOCK_IDS, pack, unpack
from peakcast.llm.token_files import read_token_files, write_token_files
from peakcast.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    normalize_rows,
    generate_text,
    sample_rows,
)

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)
FRAGMENTS = [
    "It",
    "'s",
    "'LL",
    "'",
    "..",
    " ",
    "\n",
    "\x1c",
    "\u00a0",
    "\u0301",
    "É",
    "İ",
    "Σ",
    "7",
    "J",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@given(RUNS, st.integers(0, 2**32))
@settings(deadline=None)
def test_ids_round_trip_in_full_and_per_block(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [np.empty(0, int), *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    )
    packed = pack(ids)
    assert unpack(packed).tolist() == ids.tolist()
    for block in range(len(packed.word_offsets) - 1):
        assert (
            unpack(packed, block, block + 1).tolist()
            == ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].tolist()
        )


def test_packs_maximum_ids_per_word():
    (word,) = pack(np.array([0, 1, 30_000, 20_000])).words.tolist()
    assert word == 12 << 60 | 20_001 << 45 | 30_001 << 30 | 2 << 15 | 1
    assert len(pack(np.zeros(600, int)).words) == 10
    with_outlier = pack(np.array([5] * 10 + [2**32 - 1] + [5] * 9))
    assert (len(with_outlier.words), with_outlier.escapes.tolist()) == (1, [2**32 - 1])


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoding_matches_tokenizers_library(name):
    path = queries.tokenizer_path(name)
    encoder = TextEncoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)

    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_ids_match()


def test_word_cache_resets_when_full():
    cache, cache_misses = WordCache(capacity=2), []

    def encode_lengths(words):
        cache_misses.extend(words)
        return [np.int32(len(word)).tobytes() for word in words]

    encoded = [
        cache.encode(split_words(pa.array([text])), encode_lengths).to_pylist()
        for text in ("a bb a", "bb ccc", "a")
    ]
    assert encoded == [[[1, 2, 1]], [[2, 3]], [[1]]] and cache_misses == [
        "a",
        "bb",
        "ccc",
        "a",
    ]


def test_sample_corpus_round_trips_in_doc_id_order(spark, sample_tables):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        sample_rows(sample_tables, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert normalize_rows(
        queries.packed_token_ids(spark, sample_tables)
    ) == normalize_rows(expected)


def test_edge_case_rows_round_trip_across_shards_and_segments(spark, tmp_path):
    path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    output_dir = tmp_path / "token files"
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, generate_text(doc_id, 40)) for doc_id in range(-20, 20)]
        + [(30, "long " * 250_000)]
    )
    write_token_files(
        make_documents(spark, rows), path, str(output_dir), end_id=7, shards=3
    )
    assert len(list(output_dir.glob("shards/*.s8b"))) == 3
    # Simulate a partial file left behind by a lost task.
    (output_dir / "shards" / "000001-lost.s8b").write_bytes(b"half a file")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    assert normalize_rows((row.doc_id, row.ids) for row in actual) == normalize_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, rows), path, str(output_dir), end_id=7)
