"""Plan how to pack chunks into context windows, using only a histogram of chunk sizes.

Implements non-negative least squares histogram packing (Krell et al., 2021). It enumerates all
combinations of a few sizes that fill a window, fits their repeat counts to the histogram and rounds
them. Remaining chunks are packed greedily. The cost depends on the window size, not the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class Layout(NamedTuple):
    """A packing pattern: ``sizes`` maps chunk size to count per window, and ``windows`` is the repeat count."""

    sizes: Mapping[int, int]
    windows: int


def enumerate_size_combinations(
    sizes: np.ndarray, window_size: int, max_depth: int
) -> np.ndarray:
    """Return all combinations of up to ``max_depth`` sizes that fill a window exactly, as sorted, zero-padded rows."""
    candidates = np.append(0, sizes)
    combinations = np.zeros((1, 1), int)
    for remaining_slots in range(max_depth, 1, -1):
        capacity = window_size - combinations.sum(axis=1, keepdims=True)
        row_idx, candidate_idx = np.nonzero(
            (candidates >= combinations[:, -1:])
            & (candidates * remaining_slots <= capacity)
        )
        combinations = np.column_stack(
            [combinations[row_idx], candidates[candidate_idx]]
        )
    last_size = window_size - combinations.sum(axis=1)
    return np.column_stack([combinations[:, 1:], last_size])[np.isin(last_size, sizes)]


def solve_combination_counts(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative combination counts that best fit the histogram.

    The Lawson-Hanson active-set method selects at most one combination per size, which bounds
    the number of chunks misallocated when the counts are later rounded.
    """
    scale = max(histogram.max(), 1)
    target = residual = histogram / scale
    active = np.empty(0, int)
    counts = np.empty(0)
    columns = np.empty((0, len(target)))
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    for _ in range(min(len(combinations), len(target)) * 4):
        gains = residual[sizes_by_slot].sum(axis=0)
        best_idx = gains.argmax()
        if gains[best_idx] <= _TOLERANCE:
            break
        column = np.bincount(
            combinations[best_idx][combinations[best_idx] > 0], minlength=len(target)
        )
        active = np.append(active, best_idx)
        counts = np.append(counts, 0)
        columns = np.vstack([columns, column])
        while (
            unconstrained := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until a count reaches zero, then drop it from the active set.
            step_sizes = np.divide(
                counts,
                counts - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(unconstrained)) != step_sizes.argmin()
            counts = np.maximum(counts + step_sizes.min() * (unconstrained - counts), 0)
            active = active[keep_mask]
            counts = counts[keep_mask]
            columns = columns[keep_mask]
        counts = unconstrained
        residual = target - unconstrained @ columns
    return np.bincount(active, counts * scale, minlength=len(combinations))


def find_exact_fit_layouts(
    histogram: Mapping[int, int], window_size: int, max_depth: int
) -> list[Layout]:
    """Return layouts that fill their windows exactly without exceeding the chunk counts in the histogram."""
    remaining = np.array([histogram.get(size, 0) for size in range(window_size + 1)])
    layouts = [Layout({window_size: 1}, int(remaining[window_size]))]
    remaining[window_size] = 0
    combinations = enumerate_size_combinations(
        np.flatnonzero(remaining), window_size, max_depth
    )
    counts = np.rint(solve_combination_counts(combinations, remaining))
    for idx in sorted(np.flatnonzero(counts), key=lambda i: -counts[i]):
        sizes = Counter(size for size in combinations[idx].tolist() if size)
        n_windows = int(
            min(
                counts[idx],
                *(remaining[size] // per_window for size, per_window in sizes.items()),
            )
        )
        for size, per_window in sizes.items():
            remaining[size] -= per_window * n_windows
        layouts.append(Layout(sizes, n_windows))
    return [layout for layout in layouts if layout.windows]


def best_fit_decreasing(histogram: Mapping[int, int], window_size: int) -> list[Layout]:
    """Pack chunks largest first into the fullest window they fit, processing identical windows in batches."""
    layouts_by_capacity = defaultdict(
        list, {window_size: [Layout({}, sum(histogram.values()))]}
    )
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            capacity = next(
                capacity
                for capacity in range(size, window_size + 1)
                if layouts_by_capacity.get(capacity)
            )
            sizes, n_windows = layouts_by_capacity[capacity].pop()
            per_window = min(capacity // size, remaining)
            n_used = min(n_windows, remaining // per_window)
            layouts_by_capacity[capacity - per_window * size].append(
                Layout({**sizes, size: sizes.get(size, 0) + per_window}, n_used)
            )
            if n_used < n_windows:
                layouts_by_capacity[capacity].append(Layout(sizes, n_windows - n_used))
            remaining -= per_window * n_used
    return [
        layout
        for layouts in layouts_by_capacity.values()
        for layout in layouts
        if layout.sizes
    ]
