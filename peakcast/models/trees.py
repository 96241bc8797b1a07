"""Decision trees, and how a batch of rows is sent through one inside a task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Feature = str | int


class Node(NamedTuple):
    """A leaf, which has only ``leaf``, or a split, whose branches are positions further down the tree's node list."""

    feature: Feature | None = None
    threshold: float | None = None
    if_less: int | None = None
    if_not_less: int | None = None
    if_missing: int | None = None
    leaf: float | None = None


Tree = Sequence[Node]


class Batch(NamedTuple):
    """Rows by column. ``missing`` has a mask for just those features that have missing values."""

    size: int
    values: Mapping[Feature, np.ndarray] | np.ndarray
    missing: Mapping[Feature, np.ndarray]

    @classmethod
    def of(cls, size: int, columns: Mapping[str, pa.Array]) -> "Batch":
        """A batch of Arrow doubles, in which both null and NaN are missing."""
        values = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in columns.items()
        }
        return cls(
            size,
            values,
            {name: mask for name in values if (mask := np.isnan(values[name])).any()},
        )


def leaf_positions(tree: Tree, batch: Batch) -> np.ndarray:
    """For each row, the position of the leaf that it reaches.

    Splits are resolved from the leaves upwards, for all rows at once. Choosing between two branches by wrap-around
    arithmetic on narrow integers is many times faster than following each row's own path.
    """
    narrow = np.min_scalar_type(len(tree))
    reached: dict[int, np.ndarray] = {}
    for position in reversed(range(len(tree))):
        node = tree[position]
        if node.feature is None:
            reached[position] = np.array([position], narrow)
            continue
        less = reached[node.if_less]
        not_less = reached[node.if_not_less]
        chosen = (batch.values[node.feature] < node.threshold).view(np.uint8) * (
            less - not_less
        )
        chosen += not_less
        if node.feature in batch.missing:
            np.copyto(
                chosen, reached[node.if_missing], where=batch.missing[node.feature]
            )
        reached[position] = chosen
    return np.broadcast_to(reached[0], batch.size)


def leaf_values(tree: Tree, batch: Batch) -> np.ndarray:
    """For each row, the value of the leaf that it reaches."""
    values = np.array([node.leaf or 0.0 for node in tree])
    return values[leaf_positions(tree, batch).astype(np.intp)]


def sum_leaf_values(trees: Sequence[Tree], batch: Batch) -> np.ndarray:
    """For each row, the sum of the leaves that it reaches."""
    return sum((leaf_values(tree, batch) for tree in trees), np.zeros(batch.size))
