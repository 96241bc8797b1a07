"""Executor-side helpers that split Arrow text batches into bounded slices and view them as bytes or words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024


def _byte_bounded_slices(
    values: pa.Array, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``SLICE_BYTES``. An oversized value is never split and gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with a bounded number of bytes in ``column``."""
    return (
        pa.concat_batches([batch[rows]])
        for batch in batches
        for rows in _byte_bounded_slices(batch[column], max_rows)
    )


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of at most ``SLICE_ROWS`` rows."""
    return (
        batch.slice(start, SLICE_ROWS)
        for batch in batches
        for start in range(0, len(batch), SLICE_ROWS)
    )


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split texts into size-bounded slices, replacing nulls with empty strings."""
    return (
        compact_array(texts[rows]).fill_null("") for rows in _byte_bounded_slices(texts)
    )


def compact_array(values: pa.Array) -> pa.Array:
    """Return a zero-offset copy of the array. Some Arrow string functions misread arrays with a non-zero offset."""
    return pa.concat_arrays([values])


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the byte length of each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, with the word count of each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(compact_array(texts)))
    words = parts.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = lengths_to_parent_indices(pc.list_value_length(parts).to_numpy())[
        non_empty.to_numpy(zero_copy_only=False)
    ]
    encoded = words.filter(non_empty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def split_at_boundaries(
    data: np.ndarray, lengths: np.ndarray, start_mask: np.ndarray
) -> EncodedWords:
    """Split ``flatten_bytes`` output into words, before each byte marked in ``start_mask`` and between texts."""
    text_offsets = lengths_to_offsets(lengths)
    is_boundary = np.append(start_mask, True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(offsets, text_offsets)),
    )


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ids and list offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


class WordCache:
    """Caches token ids by word so that a task doesn't re-encode frequent words. The cache is cleared when full."""

    def __init__(self, capacity: int = 500_000) -> None:
        self._capacity = capacity
        self._ids: dict[str, bytes] = {}
        self._load = 0

    def encode(
        self, words: EncodedWords, encode_uncached: Callable[[list[str]], list[bytes]]
    ) -> pa.ListArray:
        """Return the token ids of each text. ``encode_uncached`` encodes cache misses as packed 32-bit integers."""
        if self._load > self._capacity:
            self._ids, self._load = {}, 0
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._ids.get, vocabulary))
        misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            misses,
            encode_uncached([vocabulary[index] for index in misses]),
            strict=True,
        ):
            packed_ids[index] = self._ids[vocabulary[index]] = ids
            self._load += 1 + len(ids) // 128
        data, byte_lengths = flatten_bytes(pa.array(packed_ids, pa.large_binary()))
        word_tokens = to_id_lists(
            data.view(np.int32), lengths_to_offsets(byte_lengths // 4)
        ).take(words.codes)
        return to_id_lists(
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[lengths_to_offsets(words.counts)],
        )
