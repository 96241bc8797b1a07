"""Vectorised BPE encoding for batches of short words.

Each word is a row in a matrix holding the merge costs of its adjacent pairs. At each step, every row merges its
lowest-cost pair (the leftmost on ties) and updates the costs of the two new pairs that the merge creates.
"""

import sys
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from peakcast.llm.batches import lengths_to_offsets

# Each row ends with at least one padding value so that no pair spans two words.
_ROW_WIDTH = 24
_BLANK = -1


class ShortWordEncoder:
    """Vectorised BPE encoder for a vocabulary given by piece ``ids`` and merge ``costs``."""

    def __init__(self, ids: Mapping[str, int], costs: Mapping[str, float]) -> None:
        self._character_ids = np.full(sys.maxunicode + 1, _BLANK)
        characters = [piece for piece in ids if len(piece) == 1]
        self._character_ids[list(map(ord, characters))] = list(map(ids.get, characters))
        merges = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], piece_id, costs[piece])
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs, self._pieces, self._costs = map(
            np.array, zip(*merges, (sys.maxsize, _BLANK, np.inf))
        )

    def encode(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed int32 token ids. Long words and words with unknown characters get empty bytes."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows = self._character_ids[
            np.array(words, f"U{_ROW_WIDTH}").view(np.uint32).reshape(-1, _ROW_WIDTH)
        ]
        rows[np.arange(_ROW_WIDTH) >= np.minimum(lengths, _ROW_WIDTH - 1)[:, None]] = (
            _BLANK
        )
        rows[np.count_nonzero(rows != _BLANK, axis=1) < lengths] = _BLANK
        self._merge(rows.reshape(-1))
        token_mask = rows != _BLANK
        ids = rows[token_mask].astype(np.int32).tobytes()
        return [
            ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(4 * token_mask.sum(axis=1)).tolist()
            )
        ]

    def _merge(self, symbols: np.ndarray) -> None:
        positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        merge_costs = np.full(len(symbols), np.inf, np.float32)
        merged_ids = np.zeros_like(positions)

        def update_candidates(left: np.ndarray) -> None:
            pairs = symbols[left] << 32 | symbols[next_pos[left]]
            indices = np.searchsorted(self._pairs, pairs)
            merge_costs[left] = np.where(
                self._pairs[indices] == pairs, self._costs[indices], np.inf
            )
            merged_ids[left] = self._pieces[indices]

        update_candidates(np.flatnonzero(symbols != _BLANK))
        active_rows = np.arange(len(symbols) // _ROW_WIDTH)
        while len(active_rows):
            left = active_rows * _ROW_WIDTH + merge_costs.reshape(-1, _ROW_WIDTH)[
                active_rows
            ].argmin(axis=1)
            left = left[merge_costs[left] < np.inf]
            right = next_pos[left]
            active_rows = left // _ROW_WIDTH
            symbols[left], symbols[right], merge_costs[right] = (
                merged_ids[left],
                _BLANK,
                np.inf,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_candidates(np.concatenate((prev_pos[left], left)))
