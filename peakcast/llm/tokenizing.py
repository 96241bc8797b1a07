"""Batch text encoding with the ``tokenizers`` library."""

from array import array
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from peakcast.llm.batches import (
    WordCache,
    EncodedWords,
    compact_array,
    split_at_boundaries,
    flatten_bytes,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 256
_OTHER, _LETTER, _PUNCTUATION, _SPACE = range(4)
_PROBE_TEXT = " ".join(
    f"It{mark}s  AN{mark}{mark}1 Été{mark}\tof\r\n{mark}words" for mark in punctuation
)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _OTHER, np.uint8)
    for byte_class, chars in (
        (_LETTER, ascii_lowercase),
        (_PUNCTUATION, punctuation),
        (_SPACE, whitespace),
    ):
        byte_classes[list(chars.encode())] = byte_class
    return byte_classes


class TextEncoder:
    """Per-worker encoder that returns the same ids as the underlying tokenizer, without adding special tokens.

    A probe text detects whether the tokenizer ignores case and whitespace and splits words before punctuation. If so,
    ids are cached per word and only cache misses are tokenised. One text per batch is then also encoded in full to
    validate the result.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._kinds = _build_byte_classes()
        self._cache = WordCache()
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not be empty."""
        if not self._by_word:
            return self._encode_whole(texts)
        ids = self._encode_by_word(texts)
        median_index = np.argsort(pc.binary_length(texts))[len(texts) // 2]
        if ids[median_index].as_py() != self._ids(texts[median_index].as_py()):
            raise ValueError(
                "the tokenizer's ids for a text differ from those for its words"
            )
        return ids

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        ids = self._cache.encode(self._words(texts), self._encode_words)
        # Splitting and lowercasing could break or introduce an added token, so encode the rare texts with one unsplit.
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= pc.match_substring(
                texts, token, ignore_case=True
            ).to_numpy(zero_copy_only=False)
        if not has_added_token.any():
            return ids
        combined = pa.concat_arrays(
            [ids, self._encode_whole(texts.filter(has_added_token))]
        )
        return combined.take(
            np.where(
                has_added_token,
                len(texts) + np.cumsum(has_added_token) - 1,
                np.arange(len(texts)),
            )
        )

    def _words(self, texts: pa.Array) -> EncodedWords:
        data, lengths = flatten_bytes(pc.ascii_lower(compact_array(texts)))
        byte_classes = self._kinds[data]
        prev_classes = np.roll(byte_classes, 1)
        non_space = byte_classes != _SPACE
        is_word_start = (prev_classes == _SPACE) | (
            (prev_classes == _LETTER) & (byte_classes == _PUNCTUATION)
        )
        space_counts = np.diff(
            np.searchsorted(np.flatnonzero(~non_space), lengths_to_offsets(lengths))
        )
        return split_at_boundaries(
            data[non_space], lengths - space_counts, is_word_start[non_space]
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word. ASCII alphabetic words need no normalisation or splitting, so go directly to the model."""
        alpha_mask = [word.isascii() and word.isalpha() for word in words]
        tokenize = self._library.model.tokenize
        non_alpha_ids = self._encode_together(
            [word for word, is_alpha in zip(words, alpha_mask) if not is_alpha]
        )
        return [
            (
                array("i", [token.id for token in tokenize(word)]).tobytes()
                if is_alpha
                else next(non_alpha_ids)
            )
            for word, is_alpha in zip(words, alpha_mask)
        ]

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        for chunk_start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[chunk_start : chunk_start + _WORDS_PER_CALL]
            encoding = self._library.encode(" ".join(chunk), add_special_tokens=False)
            word_starts = lengths_to_offsets([len(word) + 1 for word in chunk])
            byte_offsets = (
                4
                * np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            ).tolist()
            id_bytes = array("i", encoding.ids).tobytes()
            yield from (id_bytes[start:stop] for start, stop in pairwise(byte_offsets))
