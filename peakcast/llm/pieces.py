"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Encoding starts from single characters. A priority queue holds every adjacent pair that forms a piece, ordered by that
piece's score and then by position, and the best pair is merged until the queue is empty. The ``sentencepiece`` library
loads the model, normalises and decodes, and every text in every batch is validated against the library's encoder.

Short words are encoded together with vectorised merges. All other words are encoded individually using a heap.
"""

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from peakcast.llm.batches import (
    WordCache,
    split_batches_by_bytes,
    split_at_boundaries,
    flatten_bytes,
    split_batches_by_rows,
)
from peakcast.llm.frames import cache_per_worker
from peakcast.llm.short_words import ShortWordEncoder


class PieceCodec:
    """SentencePiece encoder and decoder for a single Python worker."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("the model has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # No merge can span a byte pair that never occurs in a piece, so text can be split there into cacheable words.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }:
            self._may_cut[left_byte, right_byte] = False
        self._cache, self._short_words = WordCache(), ShortWordEncoder(
            self._ids, self._costs
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, lengths = flatten_bytes(
            pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        )
        words = split_at_boundaries(
            data, lengths, self._may_cut[np.roll(data, 1), data]
        )
        return self._cache.encode(words, self._encode_words)

    def check(self, texts: pa.Array, ids: pa.ListArray) -> None:
        """Raise ``ValueError`` if ``ids`` differs from the ``sentencepiece`` library's encoding of ``texts``."""
        if list(map(self._library.encode, texts.to_pylist())) != _as_lists(ids):
            raise ValueError(
                "the ids differ from the sentencepiece library's; the model is not a plain merge-type one"
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            [self._library.decode(row) for row in _as_lists(ids)], pa.string()
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [
            ids or self._encode_word(word)
            for word, ids in zip(words, self._short_words.encode(words))
        ]

    def _encode_word(self, word: str) -> bytes:
        ids = array("i")
        end_by_start = self._merge(word)
        start = 0
        while start < len(word):
            symbol, start = word[start : end_by_start[start]], end_by_start[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids.tobytes()

    def _merge(self, word: str) -> list[int]:
        """Apply BPE merges and return each final symbol's end offset, indexed by its start offset."""
        get_cost, length = self._costs.get, len(word)
        end_by_start = list(range(1, length + 1))
        start_by_end = list(range(-1, length))
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(word[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if end_by_start[start] != middle or end_by_start[middle] != end:
                continue
            end_by_start[start], end_by_start[middle], start_by_end[end] = (
                end,
                -1,
                start,
            )
            if (
                start
                and (cost := get_cost(word[start_by_end[start] : end])) is not None
            ):
                heappush(heap, (cost, start_by_end[start], start, end))
            if (
                end < length
                and (cost := get_cost(word[start : end_by_start[end]])) is not None
            ):
                heappush(heap, (cost, start, end, end_by_start[end]))
        return end_by_start


def _as_lists(ids: pa.ListArray) -> list[list[int]]:
    return [row.tolist() for row in ids.to_numpy(zero_copy_only=False)]


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and ``ids`` with no BOS or EOS tokens.

    Null text is treated as empty and produces no ids. ``round_trip`` adds a ``decoded`` column with the text decoded
    from the ids. Every text is also encoded by the ``sentencepiece`` library, and any mismatch fails the job.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            codec = get_codec()
            ids = codec.encode(batch["text"])
            codec.check(batch["text"], ids)
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", codec.decode(ids))
                if round_trip
                else encoded
            )

    text = make_valid_utf8(coalesce("text", lit("")))
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return docs.select(col("doc_id").cast("bigint"), text.alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Null ids are skipped, and a null list gives empty text."""
    get_codec = cache_per_worker(
        encoded.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids = array_compact(coalesce("ids", F.array()))
    projected = encoded.select(col("doc_id").cast("bigint"), ids.alias("ids"))
    return projected.mapInArrow(decode_batches, "doc_id bigint, text string")
