"""Simple-8b encoding of token ids (Anh and Moffat 2010), with escapes and block offsets.

The top four bits of each 64-bit word are a selector that determines how many values are packed into the other sixty.
Ids are stored as ``id + 1``. A rare large id would increase the bit width of its whole word, so it is *escaped*: stored
as zero, with the actual id in a separate array. Words never span blocks of ``BLOCK_IDS`` ids, so packing is vectorised
across blocks and any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 960

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

_ESCAPE_BITS = 32
_PADDING_SENTINEL = np.iinfo(np.uint32).max


class PackedIds(NamedTuple):
    """Encoded ids. The offset arrays hold each block's start in ``words`` and ``escapes``, plus a final end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids with Simple-8b."""
    ids = ids.astype(np.uint32, copy=False)
    is_escaped = ids >= _escape_threshold(ids)
    values = np.where(is_escaped, np.uint32(0), ids + np.uint32(1))
    starts, selectors = _greedy_words(values)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        value_indices = starts[word_indices] + np.arange(COUNTS[selector])[:, None]
        words[word_indices] |= np.bitwise_or.reduce(
            values[value_indices] << _shifts(selector), axis=0
        )
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    return PackedIds(
        starts.searchsorted(bounds),
        np.flatnonzero(is_escaped).searchsorted(bounds),
        words,
        ids[is_escaped],
    )


def unpack(
    packed: PackedIds, first_block: int = 0, end_block: int | None = None
) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, end_block)``. Defaults to all blocks."""
    end_block = len(packed.word_offsets) - 1 if end_block is None else end_block
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint32)
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        value_indices = starts[word_indices] + np.arange(COUNTS[selector])[:, None]
        values[value_indices] = (words[word_indices] >> _shifts(selector)) & np.uint64(
            2 ** int(WIDTHS[selector]) - 1
        )
    ids = values - np.uint32(1)
    ids[values == 0] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids


def _shifts(selector: int) -> np.ndarray:
    return (np.arange(COUNTS[selector]) * WIDTHS[selector]).astype(np.uint64)[:, None]


def _escape_threshold(ids: np.ndarray) -> int:
    """Return the smallest id to escape, based on the uniform bit width that minimises total size including escapes."""

    def total_bits(width: int) -> int:
        return width * len(ids) + _ESCAPE_BITS * np.count_nonzero(ids >= 2**width - 1)

    return 2 ** min(WIDTHS[2:-1].tolist(), key=total_bits) - 1


def _greedy_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, greedily packing as many values per word as possible."""
    selectors = _best_selectors(values)
    is_start = np.zeros(len(values), bool)
    positions = np.arange(0, len(values), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[(positions % BLOCK_IDS != 0) & (positions < len(values))]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    window_max = np.pad(
        values, (0, -len(values) % BLOCK_IDS), constant_values=_PADDING_SENTINEL
    ).reshape(-1, BLOCK_IDS)
    selectors = np.full(window_max.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_count = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(
            window_max[:, :-extra_count], window_max[:, extra_count:]
        )
        fits = window_max < 2 ** int(WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()
