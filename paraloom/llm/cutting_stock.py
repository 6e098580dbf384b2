"""Plans sequence packing from a histogram of piece lengths by solving the cutting-stock problem.

A *pattern* specifies how many pieces of each length are packed into one sequence. A linear program chooses how often
to use each pattern, and a knapsack over its dual prices generates improving patterns (Gilmore and Gomory, 1961).
Runtime depends on the sequence length and the number of length buckets, not on the number of pieces.
"""

from bisect import bisect_right

import numpy as np

_EPSILON = 1e-9
_MAX_STALLED_ITERATIONS = 8


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending ``lengths`` up into at most ``max_buckets`` buckets, greedily minimizing wasted tokens."""
    counts = counts.copy()
    while len(lengths) > max_buckets:
        merge_index = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_index + 1] += counts[merge_index]
        lengths = np.delete(lengths, merge_index)
        counts = np.delete(counts, merge_index)
    return lengths, counts


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-4
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer usage counts that exactly meet the ``demand`` for each size.

    The LP solution is rounded down, then rounded up where the fractional part exceeds 0.5 and enough pieces remain.
    The much smaller residual problem is solved in the same way.
    """
    plan, remaining = [], demand.copy()
    while remaining.any():
        active_items = np.flatnonzero(remaining)
        lp_patterns, usage = solve_relaxation(
            sizes[active_items], remaining[active_items], capacity, tolerance
        )
        patterns = np.zeros((len(lp_patterns), len(sizes)), np.int64)
        patterns[:, active_items] = lp_patterns
        floor_usage = np.floor(usage).astype(np.int64)
        fraction_order = np.argsort(floor_usage - usage, kind="stable")
        rounded_up = fraction_order[
            : max(np.count_nonzero(usage - floor_usage > 0.5), not floor_usage.any())
        ]
        pattern_counts = np.zeros(len(patterns), np.int64)
        for row, requested in [
            *enumerate(floor_usage),
            *((row, 1) for row in rounded_up),
        ]:
            pattern_items = np.flatnonzero(patterns[row])
            repeats = min(
                requested,
                (remaining[pattern_items] // patterns[row, pattern_items]).min(),
            )
            pattern_counts[row] += repeats
            remaining -= repeats * patterns[row]
        plan += [
            (patterns[row], int(pattern_counts[row]))
            for row in np.flatnonzero(pattern_counts)
        ]
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (as rows) and fractional usage counts that meet ``demand`` with the fewest sequences.

    Uses the revised simplex method with column generation. Stops when either the relative gap to the lower bound or
    the relative improvement over several consecutive pricing iterations is within ``tolerance``.
    """
    max_pieces = np.minimum(demand, capacity // sizes)
    basis, inverse, usage = _build_initial_basis(sizes, demand, max_pieces, capacity)
    lower_bound = sizes @ demand / capacity
    history = [np.inf] * _MAX_STALLED_ITERATIONS
    while True:
        objective = usage.sum()
        prices = inverse.sum(axis=0)
        columns = price_patterns(sizes, max_pieces, prices, capacity)
        column_indices, item_indices = np.nonzero(columns)
        piece_counts = columns[column_indices, item_indices]
        gains = np.bincount(column_indices, piece_counts * prices[item_indices]) - 1
        lower_bound = max(lower_bound, prices @ demand / (1 + max(gains.max(), 0)))
        if (
            min(
                objective - np.ceil(lower_bound),
                history[-_MAX_STALLED_ITERATIONS] - objective,
            )
            <= tolerance * objective
        ):
            return basis.astype(np.int64), np.maximum(usage, 0)
        history.append(objective)
        gain_threshold = max(_EPSILON, gains.max() / 8)
        while gains.max() > gain_threshold:
            entering = np.argmax(gains)
            leaving = _pivot(inverse, usage, columns[entering])
            basis[leaving] = columns[entering]
            gains -= gains[entering] * np.bincount(
                column_indices, piece_counts * inverse[leaving, item_indices]
            )


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, max_pieces: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feasible basis, its inverse and its usage counts, built by packing the largest pieces first.

    Each pattern is repeated until one size is exhausted. No later pattern contains that size, so the basis is
    triangular and can be inverted by substitution.
    """
    # Perturb the demand slightly upwards to break ties that could make the simplex method cycle.
    remaining = demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    basis, inverse = np.zeros((2, len(sizes), len(sizes)))
    usage = np.zeros(len(sizes))
    active_items = list(range(len(sizes)))
    for row, pattern in enumerate(basis):
        free_capacity, end = capacity, len(active_items)
        while end := bisect_right(
            active_items, free_capacity, hi=end, key=sizes.__getitem__
        ):
            end -= 1
            item = active_items[end]
            pattern[item] = min(
                max_pieces[item],
                free_capacity // sizes[item],
                max(1, np.floor(remaining[item])),
            )
            free_capacity -= pattern[item] * sizes[item]
        pattern_items = np.flatnonzero(pattern)
        exhausted = pattern_items[
            np.argmin(remaining[pattern_items] / pattern[pattern_items])
        ]
        usage[row] = max(0, remaining[exhausted] / pattern[exhausted])
        remaining -= usage[row] * pattern
        active_items.remove(exhausted)
        prior_rows = np.flatnonzero(basis[:row, exhausted])
        inverse[row] = (
            -basis[prior_rows, exhausted] @ inverse[prior_rows] / pattern[exhausted]
        )
        inverse[row, exhausted] = 1 / pattern[exhausted]
    return basis, inverse, usage


def _pivot(inverse: np.ndarray, usage: np.ndarray, pattern: np.ndarray) -> int:
    """Pivot ``pattern`` into the basis, updating ``inverse`` and ``usage`` in place. Returns the leaving row index."""
    pattern_items = np.flatnonzero(pattern)
    direction = inverse[:, pattern_items] @ pattern[pattern_items]
    candidate_rows = np.flatnonzero(direction > _EPSILON)
    leaving = candidate_rows[
        np.argmin(usage[candidate_rows] / direction[candidate_rows])
    ]
    step = usage[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
    usage -= step * direction
    inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    usage[leaving], inverse[leaving] = step, pivot_row
    return leaving


def price_patterns(
    sizes: np.ndarray, max_pieces: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Generate candidate patterns from a single bounded knapsack table. The last row is the highest-value pattern.

    Each of the other rows starts with one piece of a given size and optimally fills the remaining capacity using
    sizes up to that one.
    """
    best_values = np.zeros(capacity + 1)
    choices = []
    for item in np.flatnonzero(prices > _EPSILON):
        remaining, bundle_size = max_pieces[item], 1
        while remaining:
            piece_count = min(bundle_size, remaining)
            weight = piece_count * sizes[item]
            new_values = best_values[:-weight] + piece_count * prices[item]
            choices.append(
                (
                    item,
                    piece_count,
                    np.concatenate(
                        [np.zeros(weight, bool), new_values > best_values[weight:]]
                    ),
                )
            )
            np.maximum(best_values[weight:], new_values, out=best_values[weight:])
            remaining = remaining - piece_count
            bundle_size = 2 * bundle_size

    patterns = np.eye(len(sizes) + 1, len(sizes))
    free_capacities = capacity - np.append(sizes, 0)
    for item, piece_count, is_selected in reversed(choices):
        selected_rows = item + np.flatnonzero(is_selected[free_capacities[item:]])
        patterns[selected_rows, item] += piece_count
        free_capacities[selected_rows] -= piece_count * sizes[item]
    return np.minimum(patterns, max_pieces)
