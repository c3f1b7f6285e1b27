"""Plan which chunk lengths share a sequence, using only a length histogram.

The cost depends on the context length, not on the number of chunks. Lengths are rounded up into buckets,
every combination of a few buckets that fills a sequence is enumerated, and non-negative least squares (NNLS)
determines how often to repeat each combination to match the histogram. Chunks left over after rounding are
packed greedily, by exact length, into the remaining capacity and into new sequences.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-11
_STEPS_PER_CLASS = 10


class Layout(NamedTuple):
    """A group of `repeats` sequences, each with `room` free tokens and the same ordered (length, count) pairs."""

    repeats: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, repeats: int, length: int, num_chunks: int = 1) -> Layout:
        return Layout(
            repeats,
            self.room - length * num_chunks,
            (*self.contents, (length, num_chunks)),
        )


def generate_length_combinations(
    total: int, depth: int, max_value: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of `depth` non-negative integers that sums to `total`."""
    if depth == 1:
        yield (total,)
        return
    for first in range(math.ceil(total / depth), min(total, max_value or total) + 1):
        for rest in generate_length_combinations(total - first, depth - 1, first):
            yield (first, *rest)


def solve_repeat_counts(
    combinations: np.ndarray, bucket_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected combinations and their repeat counts, using the Lawson-Hanson active-set method.

    `bucket_counts[b]` is the number of chunks in bucket b. Residuals are measured in tokens, which prioritizes
    long chunks, since leftover short ones are easy to place. Bucket 0 is an empty slot and has zero weight.
    """
    weights = np.arange(len(bucket_counts)) / len(bucket_counts)
    scale = max(float((weights * bucket_counts).max()), 1.0)
    target = weights * bucket_counts / scale
    selected = np.empty(0, int)
    repeats = np.empty(0)
    columns = np.empty((0, len(bucket_counts)))
    bucket_indices = np.ascontiguousarray(combinations.T)
    for _ in range(_STEPS_PER_CLASS * len(bucket_counts)):
        gains = (weights * (target - repeats @ columns))[bucket_indices].sum(axis=0)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE:
            break
        column = weights * np.bincount(combinations[best], minlength=len(bucket_counts))
        selected = np.r_[selected, best]
        repeats = np.r_[repeats, 0]
        columns = np.vstack([columns, column])
        while ((unconstrained := _solve_least_squares(columns, target)) < 0).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats = repeats + step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask].clip(min=0)
            columns = columns[keep_mask]
        repeats = unconstrained
    return combinations[selected], repeats * scale


def _solve_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the normal equations. The ridge term only matters if rounding admitted a linearly dependent column."""
    return np.linalg.solve(
        columns @ columns.T + 1e-14 * np.eye(len(columns)), columns @ target
    )


def _build_nnls_layouts(
    remaining: list[int], max_depth: int, num_buckets: int
) -> list[Layout]:
    """Build layouts from the rounded NNLS solution, limited by the counts in `remaining`, which is updated in place."""
    context_length = len(remaining) - 1
    width = math.ceil(context_length / num_buckets)
    # Exclude full-length chunks: they need no planning, and their count would dominate the objective.
    buckets = [
        range(min(b * width, context_length - 1), max(b - 1, 0) * width, -1)
        for b in range(context_length // width + 1)
    ]

    def count_available(bucket: int) -> int:
        return sum(remaining[length] for length in buckets[bucket])

    def extend_layout(layout: Layout, bucket: int) -> Iterator[Layout]:
        needed = layout.repeats
        for length in buckets[bucket]:
            if allocated := min(needed, remaining[length]):
                remaining[length] -= allocated
                needed -= allocated
                yield layout.adding(allocated, length)

    combinations = np.array(
        list(generate_length_combinations(len(buckets) - 1, max_depth))
    )
    selected, repeats = solve_repeat_counts(
        combinations, np.array([count_available(b) for b in range(len(buckets))], float)
    )
    layouts = []
    for repeat_count, combination in sorted(
        zip(repeats.tolist(), selected.tolist()), reverse=True
    ):
        bucket_counts = Counter(filter(None, combination))
        group = [
            Layout(
                min(
                    round(repeat_count),
                    *(count_available(b) // n for b, n in bucket_counts.items()),
                ),
                context_length,
            )
        ]
        for bucket in bucket_counts.elements():
            group = [
                extended
                for layout in group
                for extended in extend_layout(layout, bucket)
            ]
        layouts += group
    return layouts


def _pack_best_fit_decreasing(
    layouts: list[Layout], remaining: list[int]
) -> list[Layout]:
    """Place the remaining chunks longest first, each in the layout where it leaves the least free capacity."""
    context_length = len(remaining) - 1
    by_capacity = attrgetter("room")
    layouts = sorted(layouts, key=by_capacity)
    for length in range(context_length, 0, -1):
        num_unplaced = remaining[length]
        while num_unplaced:
            index = bisect_left(layouts, length, key=by_capacity)
            layout = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(num_unplaced, context_length)
            )
            num_chunks = min(layout.room // length, num_unplaced)
            repeats = min(layout.repeats, num_unplaced // num_chunks)
            num_unplaced -= repeats * num_chunks
            insort(layouts, layout.adding(repeats, length, num_chunks), key=by_capacity)
            if layout.contents and repeats < layout.repeats:
                insort(
                    layouts,
                    layout._replace(repeats=layout.repeats - repeats),
                    key=by_capacity,
                )
    return layouts


def plan_layouts(
    histogram: list[int], max_depth: int, num_buckets: int
) -> list[Layout]:
    """Return layouts holding exactly `histogram[n]` chunks of each length n. The last index is the context length."""
    remaining = list(histogram)
    return _pack_best_fit_decreasing(
        _build_nnls_layouts(remaining, max_depth, num_buckets), remaining
    )
