"""A hierarchical index for Hamming search over 64-bit codes sorted by Gray rank.

Neighbours in Gray order differ in few bits, so a contiguous range of codes shares many. Each node
stores the bits common to all its codes that no ancestor already stores. A search accumulates the Hamming
distance to these patterns as it descends, and prunes a subtree once the distance exceeds the limit.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned

from ledgersift.llm.components import merged

_FANOUT = 4
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(code: Column) -> Column:
    """Return the code's rank in the reflected Gray sequence, offset so that it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(1 << 63)))


def _levels(reducer: np.ufunc, leaves: np.ndarray) -> list[np.ndarray]:
    """Reduce the leaves under each node, returning one array per level from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            reducer.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FANOUT))
        )
    return levels


def _compute_uniform_labels(labels: np.ndarray) -> list[np.ndarray]:
    """Return, for each node, the label shared by all its codes, or -1 if they differ."""
    label_ranges = zip(_levels(np.minimum, labels), _levels(np.maximum, labels))
    return [np.where(low == high, low, -1) for low, high in label_ranges]


class GrayIndex:
    """A tree with the codes at level 0. The masks on each root-to-leaf path cover every bit exactly once."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        and_levels = _levels(np.bitwise_and, codes)
        shared_masks = [
            ~(and_bits ^ or_bits)
            for and_bits, or_bits in zip(and_levels, _levels(np.bitwise_or, codes))
        ]
        self.masks = [
            child & ~parent.repeat(_FANOUT)[: len(child)]
            for child, parent in pairwise(shared_masks)
        ]
        self.masks.append(shared_masks[-1])
        self.patterns = [
            and_bits & mask for and_bits, mask in zip(and_levels, self.masks)
        ]
        self.pruned = np.zeros(len(self.masks), np.int64)

    def components(
        self,
        max_distance: int,
        starts: np.ndarray,
        stops: np.ndarray,
        exact_masks: np.ndarray | None = None,
    ) -> np.ndarray:
        """Label each code with the lowest index in its connected component, linking codes within `max_distance`.

        Code i is compared with the codes in `[starts[i], stops[i])`, which must match it on the bits in
        `exact_masks[i]`. Nodes whose codes are all in its component already are skipped, so a dense cluster
        costs far less than comparing all pairs. `pruned` counts the nodes rejected as too distant per level.
        """
        exact_masks = np.zeros_like(self.codes) if exact_masks is None else exact_masks
        labels = np.arange(len(self.codes))
        uniform_labels = _compute_uniform_labels(labels)
        query = np.flatnonzero(starts < stops)
        stack = [
            (
                len(self.masks) - 1,
                query,
                np.zeros_like(query),
                np.zeros(len(query), np.uint8),
            )
        ]
        while stack:
            level, query, node, distance = stack.pop()
            diff_bits = (self.codes[query] & self.masks[level][node]) ^ self.patterns[
                level
            ][node]
            distance = distance + np.bitwise_count(diff_bits)
            is_near = (distance <= max_distance) & (diff_bits & exact_masks[query] == 0)
            self.pruned[level] += len(query) - np.count_nonzero(is_near)
            is_candidate = is_near & (uniform_labels[level][node] != labels[query])
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if level:
                child_span = _FANOUT ** (level - 1)
                children = node[:, None] * _FANOUT + np.arange(_FANOUT)
                in_range = (children * child_span < stops[query, None]) & (
                    children >= starts[query, None] // child_span
                )
                parents = np.nonzero(in_range)[0]
                children = children[in_range]
                for offset in range(0, len(parents), _MAX_FRONTIER_SIZE):
                    batch = slice(offset, offset + _MAX_FRONTIER_SIZE)
                    stack.append(
                        (
                            level - 1,
                            query[parents[batch]],
                            children[batch],
                            distance[parents[batch]],
                        )
                    )
            elif len(query):
                labels = merged(labels, query, node)
                uniform_labels = _compute_uniform_labels(labels)
        return labels
