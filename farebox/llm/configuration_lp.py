"""Bin packing over a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins needed to cover
every length's count, allowing fractional use of configurations. Its size depends only on the capacity, not on the
counts. A histogram is an array of counts indexed by length, from 0 to the capacity.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import chain

import numpy as np

from farebox.llm.arrays import lengths_to_offsets, offsets_to_run_ids

Configuration = tuple[int, ...]

# The solver stops once a cover is within this relative gap, plus one bin, of a proven lower bound.
OPTIMALITY_GAP = 0.001
# Between pricing rounds, prices and amounts are updated WEIGHT_UPDATES times, each by a ratio to the power of DAMPING.
WEIGHT_UPDATES = 100
DAMPING = 0.7
# A configuration enters the cover with ENTRY_SHARE of the bins it could fill, and is pruned below EXIT_SHARE.
ENTRY_SHARE, EXIT_SHARE = 1e-2, 1e-4
MIN_PRICE = 1e-9
# Fractional bins are only rounded up above this threshold.
MIN_FRACTION = 0.1

# In the greedy cover, a price decays by exp(-LEARNING_RATE) as its length is covered, in increments of STEP * count.
LEARNING_RATE = 0.02
STEP = 0.5
# Initial prices are slightly superlinear in length, since long items are harder to place.
LONG_ITEM_PREMIUM = 0.005
# A configuration is used while its value is within this relative tolerance of the best value.
TOLERANCE = 0.003


class KnapsackSolver:
    """Find the highest-value configurations at given prices using bounded knapsack dynamic programming.

    Each length's supply is split into bundles of 1, 2, 4, ... items, shortest lengths first by default. ``values``
    holds the value of the best configuration ending with each bundle, so one run prices thousands of configurations.

    If a length and those before it form a configuration whose value exceeds ``limit``, it is added to ``over_limit``
    and the length's price is reduced accordingly. No configuration exceeds ``limit`` at the resulting ``prices``.
    """

    def __init__(
        self,
        prices: np.ndarray,
        supply: np.ndarray,
        order: np.ndarray | None = None,
        limit: float = math.inf,
    ):
        self._capacity = len(prices) - 1
        self.prices = prices.copy()
        self.over_limit = []
        self._bundles: list[tuple[int, int]] = []
        for length in (np.flatnonzero(supply) if order is None else order).tolist():
            remaining = min(int(supply[length]), self._capacity // length)
            copies = 1
            while remaining > 0:
                self._bundles.append((length, min(copies, remaining)))
                remaining, copies = remaining - copies, 2 * copies
        # Backpointers: entry [b, c] is the last bundle of the best packing of capacity c using bundles before b, or -1.
        self._last = np.empty(
            (len(self._bundles) + 1, len(prices)),
            np.min_scalar_type(-len(self._bundles) - 1),
        )
        self._last[0] = -1
        self.values = np.empty(len(self._bundles))
        best_by_capacity = np.zeros(len(prices))
        previous_length = 0
        for bundle, (length, copies) in enumerate(self._bundles):
            if length != previous_length and limit < math.inf:
                residual_values = best_by_capacity[self._capacity - length :: -length][
                    : supply[length]
                ]
                price_caps = (limit - residual_values) / np.arange(
                    1, len(residual_values) + 1
                )
                num_items = int(price_caps.argmin()) + 1
                if prices[length] > price_caps[num_items - 1]:
                    self.prices[length], free_capacity = (
                        max(price_caps[num_items - 1], 0),
                        self._capacity - num_items * length,
                    )
                    self.over_limit.append(
                        self._filled(
                            (length,) * num_items,
                            self._last.item(bundle, free_capacity),
                        )
                    )
            size, previous_length = length * copies, length
            with_bundle = best_by_capacity[:-size] + self.prices[length] * copies
            self.values[bundle] = with_bundle[-1]
            self._last[bundle + 1] = self._last[bundle]
            self._last[bundle + 1, size:][
                with_bundle > best_by_capacity[size:]
            ] = bundle
            np.maximum(
                best_by_capacity[size:], with_bundle, out=best_by_capacity[size:]
            )

    def configuration(self, bundle: int) -> Configuration:
        """Return the best configuration ending with ``bundle``, longest item first."""
        return self._filled((), bundle)

    def _filled(self, lengths: Configuration, bundle: int) -> Configuration:
        free_capacity = self._capacity - sum(lengths)
        while bundle >= 0:
            length, copies = self._bundles[bundle]
            free_capacity = free_capacity - length * copies
            lengths = lengths + (length,) * copies
            bundle = self._last.item(bundle, free_capacity)
        return tuple(sorted(lengths, reverse=True))


def build_greedy_cover(counts: np.ndarray) -> dict[Configuration, float]:
    """Build a greedy cover, fullest bins first, leaving less than one item of each length uncovered.

    The result can be far from optimal.
    """
    prices = np.linspace(0, 1, len(counts)) ** (1 + LONG_ITEM_PREMIUM)
    uncovered = counts.astype(float)
    usage = defaultdict(float)
    step_sizes = np.ceil(STEP * counts)
    while (uncovered >= 1).any():
        knapsack = KnapsackSolver(prices, np.floor(uncovered))
        min_value = (1 - TOLERANCE) * knapsack.values.max()
        for bundle in np.flatnonzero(knapsack.values >= min_value)[::-1].tolist():
            configuration = knapsack.configuration(bundle)
            item_counts = Counter(configuration).items()
            if any(uncovered[length] < copies for length, copies in item_counts):
                continue
            if (
                sum(prices[length] * copies for length, copies in item_counts)
                < min_value
            ):
                continue
            amount = max(
                1,
                min(
                    min(uncovered[length], step_sizes[length]) / copies
                    for length, copies in item_counts
                ),
            )
            usage[configuration] += amount
            for length, copies in item_counts:
                uncovered[length] = max(0, uncovered[length] - amount * copies)
                prices[length] *= math.exp(
                    -LEARNING_RATE * amount * copies / counts[length]
                )
    return dict(usage)


def _reweight_cover(
    usage: dict[Configuration, float], prices: np.ndarray, counts: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Alternately update prices and configuration amounts, then cover any shortfall with single-length bins."""
    items = np.fromiter(chain.from_iterable(usage), np.int64)
    offsets = lengths_to_offsets(np.fromiter(map(len, usage), np.int64))
    configuration_ids, amounts = offsets_to_run_ids(offsets), np.fromiter(
        usage.values(), float
    )
    min_amounts = (
        EXIT_SHARE * np.minimum.reduceat(counts[items], offsets[:-1]) / np.diff(offsets)
    )
    for _ in range(WEIGHT_UPDATES):
        coverage = np.bincount(items, amounts[configuration_ids], len(counts))
        price_factors = (counts / coverage.clip(min=0.5)).clip(0.5, 2) ** DAMPING
        prices = (prices * price_factors).clip(MIN_PRICE, 2)
        # Extrapolate prices one step ahead; otherwise amounts and prices would oscillate around the optimum.
        amounts *= (
            np.bincount(configuration_ids, (prices * price_factors)[items]).clip(0.5, 2)
            ** DAMPING
        )
    amounts[amounts < min_amounts] = 0
    cover = {
        configuration: amount
        for configuration, amount in zip(usage, amounts.tolist())
        if amount
    }
    shortfall = counts - np.bincount(items, amounts[configuration_ids], len(counts))
    for length in np.flatnonzero(shortfall > 0).tolist():
        single_length_bin = (length,) * min(
            (len(counts) - 1) // length, int(counts[length])
        )
        cover[single_length_bin] = cover.get(single_length_bin, 0) + shortfall[
            length
        ] / len(single_length_bin)
    return cover, prices


def solve_fractional_cover(
    counts: np.ndarray, initial_plan: Counter[Configuration]
) -> tuple[dict[Configuration, float], float]:
    """Return a fractional cover and a lower bound on the bin count, within ``OPTIMALITY_GAP`` plus one bin.

    Uses multiplicative weights starting from ``initial_plan``, with prices as the weights: prices rise for
    under-covered lengths and fall for the rest. Configurations worth more than one bin gain usage, while those worth
    less lose it until they are pruned. The knapsack solver generates new ones (column generation).
    At any prices, the total item value divided by the best configuration's value is a lower bound on the bin count.
    """
    usage, prices = dict(initial_plan), np.linspace(0, 1, len(counts))
    lower_bound = max(prices @ counts, counts[(len(counts) + 1) // 2 :].sum())
    entering, rng = {}, np.random.default_rng(0)
    while sum(usage.values()) > (1 + OPTIMALITY_GAP) * lower_bound + 1:
        usage, prices = _reweight_cover(entering | usage, prices, counts)
        # The highest-weight lengths go first to keep their prices; random jitter varies which lengths are combined.
        order = np.argsort(-prices * counts * rng.lognormal(size=len(counts)))
        knapsack, entering = (
            KnapsackSolver(prices, counts, order[counts[order] > 0], limit=1),
            {},
        )
        lower_bound = max(lower_bound, knapsack.prices @ counts)
        new_configurations = [
            configuration
            for configuration in knapsack.over_limit
            if configuration not in usage
        ]
        occurrences = Counter(chain.from_iterable(new_configurations))
        for configuration in new_configurations:
            entering[configuration] = ENTRY_SHARE * min(
                counts[item] / occurrences[item] ** 0.5 for item in configuration
            )
    return usage, lower_bound


def _extract_integer_bins(
    usage: dict[Configuration, float], counts: np.ndarray
) -> Counter[Configuration]:
    """Extract a cover's whole bins, dropping surplus items, then round up the largest fractions while items remain."""
    remaining, bins = counts.tolist(), Counter()

    def fill_bins(item_counts: Counter[int], num_requested: int) -> int:
        num_filled = min(
            num_requested,
            *(remaining[length] // copies for length, copies in item_counts.items()),
        )
        bins[tuple(item_counts.elements())] += num_filled
        for length, copies in item_counts.items():
            remaining[length] -= num_filled * copies
        return num_filled

    for configuration in sorted(usage, key=usage.get, reverse=True):
        num_requested, item_counts = int(usage[configuration]), Counter(configuration)
        while num_requested and (
            item_counts := item_counts
            & Counter({length: remaining[length] for length in item_counts})
        ):
            num_requested -= fill_bins(item_counts, num_requested)
    for configuration in sorted(
        usage, key=lambda lengths: usage[lengths] % 1, reverse=True
    ):
        if usage[configuration] % 1 > MIN_FRACTION:
            fill_bins(Counter(configuration), 1)
    return +bins


def round_cover(
    usage: dict[Configuration, float], counts: np.ndarray
) -> Counter[Configuration]:
    """Pack every item exactly once by rounding the cover down and placing the remainder with best-fit decreasing."""
    capacity = len(counts) - 1
    remaining = counts.tolist()
    bins = sorted(
        (capacity - sum(lengths), lengths, int(amount))
        for lengths, amount in usage.items()
        if amount >= 1
    )
    for _, configuration, num_bins in bins:
        for length in configuration:
            remaining[length] -= num_bins
    for length in range(capacity, 0, -1):
        while remaining[length]:
            index = bisect_left(bins, (length,))
            free_capacity, configuration, num_available = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, (), remaining[length])
            )
            copies = min(free_capacity // length, remaining[length])
            num_filled = min(remaining[length] // copies, num_available)
            insort(
                bins,
                (
                    free_capacity - copies * length,
                    configuration + (length,) * copies,
                    num_filled,
                ),
            )
            if configuration and num_available > num_filled:
                insort(bins, (free_capacity, configuration, num_available - num_filled))
            remaining[length] -= copies * num_filled
    plan: Counter[Configuration] = Counter()
    for _, configuration, count in bins:
        plan[tuple(sorted(configuration, reverse=True))] += count
    return plan


def plan_bins(counts: np.ndarray) -> Counter[Configuration]:
    """Return the bin count per configuration, using no more bins than the greedy cover or best-fit decreasing alone."""
    initial_plan = min(
        round_cover(build_greedy_cover(counts), counts),
        round_cover({}, counts),
        key=Counter.total,
    )
    usage, _ = solve_fractional_cover(counts, initial_plan)
    return min(
        initial_plan,
        round_cover(_extract_integer_bins(usage, counts), counts),
        key=Counter.total,
    )
