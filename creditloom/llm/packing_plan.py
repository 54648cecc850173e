"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The cost of planning depends on the sequence capacity, not on the number of pieces.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import find_run_starts

# The linear program has one constraint per length, or per band of adjacent lengths if there are
# more distinct lengths than this. The rounding step restores the exact lengths.
MAX_BANDS = 64

# The multiplicative weights solver covers the histogram COVERS times, and scales a band's weight
# by exp(-DECAY) each time the band is covered.
COVERS = 40
DECAY = 0.25

# The solver stops early once the relative optimality gap is within this tolerance.
TOLERANCE = 0.001


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that use every piece exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``. The capacity is the last index of
    ``histogram``, and ``histogram[0]`` must be 0.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    band_ids = (
        lengths if len(lengths) <= MAX_BANDS else (lengths * MAX_BANDS - 1) // capacity
    )
    band_starts = find_run_starts(band_ids)
    demand = np.add.reduceat(histogram[lengths], band_starts)
    sizes = np.add.reduceat(histogram[lengths] * lengths, band_starts) // demand
    solution = solve_configuration_lp(sizes, demand, capacity)
    return _round_lp_solution(
        solution, np.split(lengths, band_starts[1:]), histogram.copy()
    )


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Find a near-optimal fractional packing of ``demand[i]`` items of each size ``sizes[i]``.

    A configuration lists the item indices of one sequence in descending order. Each iteration
    prices the items by their weights, adds enough of the highest-value configuration to cover one
    of its items once more, and decays the weights of the covered items.
    """
    coverage, lower_bound = np.zeros(len(sizes)), 0.0
    usage: Counter[tuple[int, ...]] = Counter()
    while (is_active := coverage < COVERS - 1e-9).any():
        weights = is_active * sizes * np.exp(-DECAY * (coverage - coverage.min()))
        configuration = solve_bounded_knapsack(sizes, weights, demand, capacity)
        coverage_rate = np.bincount(configuration, minlength=len(sizes)) / demand
        is_included = coverage_rate > 0
        amount = (
            np.minimum(1, COVERS - coverage[is_included]) / coverage_rate[is_included]
        ).min()
        coverage += amount * coverage_rate
        usage[configuration] += amount
        # This configuration has the maximum weight, so total weight / its weight is a lower bound.
        lower_bound = max(
            lower_bound, weights @ demand / weights[list(configuration)].sum()
        )
        if usage.total() <= (1 + TOLERANCE) * lower_bound * coverage.min():
            break
    return {
        configuration: amount / coverage.min()
        for configuration, amount in usage.items()
    }


def solve_bounded_knapsack(
    sizes: np.ndarray, values: np.ndarray, max_counts: np.ndarray, capacity: int
) -> tuple[int, ...]:
    """Return the highest-value items that fit, up to ``max_counts`` each, by dynamic programming."""
    best_values = np.zeros(capacity + 1)
    choices = []
    for item in np.flatnonzero(values > 0).tolist():
        size = int(sizes[item])
        # Binary splitting: bundles of 1, 2, 4, ... copies can sum to any count.
        remaining = min(int(max_counts[item]), capacity // size)
        bundle_size = 1
        while copies := min(bundle_size, remaining):
            total_size = copies * size
            candidate_values = (
                best_values[: capacity + 1 - total_size] + copies * values[item]
            )
            choices.append(
                (item, copies, total_size, candidate_values > best_values[total_size:])
            )
            np.maximum(
                best_values[total_size:], candidate_values, out=best_values[total_size:]
            )
            remaining = remaining - copies
            bundle_size = 2 * bundle_size
    selected, free_capacity = [], capacity
    for item, copies, total_size, is_selected in reversed(choices):
        if free_capacity >= total_size and is_selected[free_capacity - total_size]:
            selected += [item] * copies
            free_capacity -= total_size
    return tuple(selected)


def _round_lp_solution(
    solution: dict[tuple[int, ...], float],
    bands: list[np.ndarray],
    remaining: np.ndarray,
) -> list[PackingPattern]:
    """Round a fractional solution over bands to whole sequences with exact lengths.

    Each sequence starts with the longest remaining piece. Configurations that begin with its band
    get quotas of that band's pieces in proportion to the solution, and the sequence uses the one
    with the largest remaining quota. Pieces with no matching configuration are packed by best fit.
    """
    patterns = []
    for band in reversed(range(len(bands))):
        quotas = {
            items[1:]: amount for items, amount in solution.items() if items[0] == band
        }
        num_slots = sum(
            amount * (1 + other_bands.count(band))
            for other_bands, amount in quotas.items()
        )
        num_pieces = remaining[bands[band]].sum()
        quotas = {
            other_bands: amount * num_pieces / num_slots
            for other_bands, amount in quotas.items()
        } or {(): num_pieces}
        for length in bands[band][::-1].tolist():
            while remaining[length]:
                other_bands = max(quotas, key=quotas.get)
                pieces = Counter(
                    _fill_sequence(
                        length, [bands[i] for i in other_bands], remaining.copy()
                    )
                )
                num_sequences = min(
                    int(remaining[piece]) // copies for piece, copies in pieces.items()
                )
                if quotas[other_bands] > 0:
                    num_sequences = min(
                        num_sequences, int(round(quotas[other_bands])) or 1
                    )
                quotas[other_bands] -= num_sequences
                for piece, copies in pieces.items():
                    remaining[piece] -= copies * num_sequences
                patterns.append(
                    PackingPattern(
                        tuple(sorted(pieces.elements(), reverse=True)), num_sequences
                    )
                )
    return patterns


def _fill_sequence(
    first_length: int, bands: list[np.ndarray], remaining: np.ndarray
) -> list[int]:
    """Fill a sequence with ``first_length``, one piece per band except the last, then best fits.

    Each piece targets its band's mean length plus an equal share of the slack. If a single piece
    exactly fills the space after the first, the bands are ignored, as no configuration does better.
    """
    pieces, free_capacity = [], len(remaining) - 1

    def add_piece(length: int) -> None:
        nonlocal free_capacity
        pieces.append(int(length))
        remaining[length] -= 1
        free_capacity -= int(length)

    add_piece(first_length)
    bands = (
        []
        if remaining[free_capacity]
        else [band for band in bands if remaining[band].any()]
    )
    means = [band @ remaining[band] / remaining[band].sum() for band in bands]
    for i, band in enumerate(bands[:-1]):
        if len(available := band[(remaining[band] > 0) & (band <= free_capacity)]):
            target = means[i] + (free_capacity - sum(means[i:])) / (len(bands) - i)
            add_piece(
                available[max(0, np.searchsorted(available, target, "right") - 1)]
            )
    while len(fitting_lengths := np.flatnonzero(remaining[: free_capacity + 1])):
        add_piece(fitting_lengths[-1])
    return pieces
