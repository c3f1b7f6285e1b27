"""Find all runs that repeat a period at least four times, using string synchronizing sets.

A synchronizing set at scale t (Kempa and Kociumaka, 2019) samples about one in every t/2 positions, based
only on the 2t symbols starting at each position. Identical contexts are therefore sampled consistently, so
in a run with a period from t to 2t, the context of some sampled position recurs exactly one period later.
Highly periodic windows would all tie and are excluded; their periods are already known, either from a
finer scale or from comparing the sequence with its smallest shifts.

Hashes are only used to generate candidate periods. Every run is verified and measured on the actual symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgersift.llm.texts import splitmix64

MIN_REPEATS = 4

# Periods up to this scale are found by direct comparison.
_MIN_SCALE = 8
_EXCLUDED_HASH = np.iinfo(np.uint64).max


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Return (start, length, smallest period) for each run, sorted by start and period.

    Runs longer than `longest` are not searched for.
    """
    runs = np.concatenate(
        [_find_runs_with_period(symbols, period) for period in range(1, _MIN_SCALE + 1)]
    )
    scale = 1
    window_hashes = splitmix64(symbols.astype(np.uint64) + 1)
    while MIN_REPEATS * scale < longest:
        context_hashes = splitmix64(3 * window_hashes[:-scale] + window_hashes[scale:])
        if scale >= _MIN_SCALE:
            sync_positions = build_synchronizing_set(
                window_hashes,
                _periodic_window_mask(runs, scale, len(window_hashes)),
                scale,
            )
            new_runs = list(
                _extend_candidate_runs(
                    symbols,
                    *_find_candidate_runs(
                        sync_positions, context_hashes[sync_positions], scale
                    ),
                )
            )
            runs = np.concatenate([runs, np.array(new_runs, np.int64).reshape(-1, 3)])
        scale, window_hashes = 2 * scale, context_hashes
    # Multiples of a run's period produce the same span, so deduplicate and keep the smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[np.sort(np.unique(runs[:, :2], axis=0, return_index=True)[1])]


def _find_runs_with_period(symbols: np.ndarray, period: int) -> np.ndarray:
    is_match = np.concatenate([[False], symbols[period:] == symbols[:-period], [False]])
    starts, stops = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
    runs = np.column_stack(
        [starts, stops - starts + period, np.full(len(starts), period)]
    )
    return runs[runs[:, 1] >= MIN_REPEATS * period]


def _periodic_window_mask(runs: np.ndarray, scale: int, num_windows: int) -> np.ndarray:
    """Flag the windows of length `scale` that contain four periods and therefore lie within one of the `runs`."""
    starts, lengths, _ = runs[
        (MIN_REPEATS * runs[:, 2] <= scale) & (runs[:, 1] >= scale)
    ].T
    deltas = np.zeros(num_windows + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, starts + lengths - scale + 1, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def build_synchronizing_set(
    window_hashes: np.ndarray, is_excluded: np.ndarray, scale: int
) -> np.ndarray:
    """Return the positions where the first or last of the next `scale` + 1 windows has the minimum hash."""
    ranks = np.where(is_excluded, _EXCLUDED_HASH, window_hashes)
    min_ranks = _sliding_minimum(ranks, scale + 1)
    return np.flatnonzero(
        (np.minimum(ranks[:-scale], ranks[scale:]) == min_ranks)
        & (min_ranks != _EXCLUDED_HASH)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window minima in linear time from the suffix and prefix minima of blocks of size `width`."""
    blocks = np.pad(values, (0, -len(values) % width), "edge").reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_min[: len(values) - width + 1], prefix_min[width - 1 : len(values)]
    )


def _find_candidate_runs(
    sync_positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context next recurs at a distance in (`scale`, 2 * `scale`], and those distances."""
    order = np.argsort(context_hashes, kind="stable")
    positions = sync_positions[order][:-1]
    periods = np.diff(sync_positions[order])
    is_candidate = (
        (np.diff(context_hashes[order]) == 0)
        & (periods > scale)
        & (periods <= 2 * scale)
    )
    return positions[is_candidate], periods[is_candidate]


def _extend_candidate_runs(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend each candidate in both directions, skipping those covered by the previous extension."""
    covered_until = (0, 0)
    for period, position in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, position) >= covered_until:
            start = position - _common_prefix_length(
                symbols[:position][::-1], symbols[: position + period][::-1]
            )
            stop = position + _common_prefix_length(
                symbols[position + period :], symbols[position:]
            )
            covered_until = (period, stop)
            if stop + period - start >= MIN_REPEATS * period:
                yield start, stop + period - start, period


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    offset = 0
    while offset < len(shorter):
        stop = min(2 * offset + 256, len(shorter))
        mismatches = shorter[offset:stop] != longer[offset:stop]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = stop
    return offset
