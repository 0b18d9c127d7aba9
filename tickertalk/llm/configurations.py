"""Plan sequence packing from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The linear program minimizes the
number of sequences needed to cover all pieces (Gilmore and Gomory 1961). Its size depends on the capacity,
not on the number of pieces, so planning for a billion pieces costs no more than for a million.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 128


class Configuration(NamedTuple):
    """A packing pattern: `pieces` maps length to count per sequence, and `sequences` is how often it is used."""

    pieces: dict[int, int]
    sequences: int


def plan_configurations(
    histogram: Mapping[int, int], capacity: int, num_classes: int = LENGTH_CLASSES
) -> list[Configuration]:
    """Return configurations that assign every piece exactly once.

    The LP is solved with lengths rounded to multiples of `capacity / num_classes`. Its solution is rounded
    to whole sequences, whose slots are filled with actual pieces; the last slot takes the best fit for the
    remaining capacity. Pieces left over after rounding are packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError("every piece must have a length from 1 to the capacity")
    num_buckets = min(num_classes, capacity)
    bucket_width = capacity / num_buckets
    demands = np.zeros(num_buckets + 1)
    for length, count in histogram.items():
        demands[round(length / bucket_width)] += count

    unassigned = _UnassignedPieces(histogram)
    plan = []
    pending_sequences = 0.0
    for sizes, amount in sorted(solve_configuration_lp(demands).items(), reverse=True):
        pending_sequences += amount
        slot_limits = [int((size + 0.5) * bucket_width) for size in sizes[:-1]]
        while pending_sequences >= 0.5 and unassigned:
            plan.append(
                unassigned.take(capacity, slot_limits, int(pending_sequences + 0.5))
            )
            pending_sequences -= plan[-1].sequences
    return _repack_underfilled([*plan, *unassigned.take_all(capacity)], capacity)


def _repack_underfilled(
    plan: list[Configuration], capacity: int
) -> list[Configuration]:
    """Repack the pieces of all underfilled sequences if doing so reduces the sequence count."""
    full_configs, pieces_to_repack = [], Counter()
    for pieces, num_sequences in plan:
        if sum(length * count for length, count in pieces.items()) == capacity:
            full_configs.append(Configuration(pieces, num_sequences))
        else:
            pieces_to_repack.update(
                {length: count * num_sequences for length, count in pieces.items()}
            )
    repacked_plan = [
        *full_configs,
        *_UnassignedPieces(pieces_to_repack).take_all(capacity),
    ]
    return min(
        plan,
        repacked_plan,
        key=lambda configs: sum(config.sequences for config in configs),
    )


def solve_configuration_lp(
    demands: np.ndarray, steps: int = 40, learning_rate: float = 0.02
) -> dict[tuple[int, ...], float]:
    """Return fractional usage counts per configuration that cover `demands[size]` for every size from 1.

    Configurations are keyed by their sizes in descending order, and the capacity is the largest size.
    The solver uses multiplicative weights, initializing each size's price to the size itself. Each iteration
    uses the highest-priced configuration until one of its sizes has gained `1 / steps` of its demand,
    and prices decay exponentially with the fraction covered (Young 2001, "Sequential and parallel algorithms
    for mixed packing and covering").
    """
    uncovered = demands.astype(float)
    prices = np.arange(len(demands)) * (demands > 0).astype(float)
    solution = defaultdict(float)
    while prices.any():
        sizes = solve_pricing_knapsack(prices)
        used_sizes, counts = np.unique(sizes, return_counts=True)
        amount = (
            np.minimum(demands[used_sizes] / steps, uncovered[used_sizes]) / counts
        ).min()
        solution[sizes] += amount
        uncovered[used_sizes] -= amount * counts
        prices[used_sizes] *= np.exp(
            -learning_rate * steps * amount * counts / demands[used_sizes]
        )
        prices[uncovered <= 1e-9 * demands] = 0
    return dict(solution)


def solve_pricing_knapsack(prices: np.ndarray) -> tuple[int, ...]:
    """Solve the unbounded knapsack: return the sizes that maximize total price within capacity `len(prices) - 1`."""
    best_value = np.zeros(len(prices))
    last_size = [0] * len(prices)
    for capacity in range(1, len(prices)):
        totals = best_value[:capacity] + prices[capacity:0:-1]
        remainder = int(totals.argmax())
        best_value[capacity], last_size[capacity] = (
            totals[remainder],
            capacity - remainder,
        )
    sizes, capacity = [], len(prices) - 1
    while capacity:
        sizes.append(last_size[capacity])
        capacity -= last_size[capacity]
    return tuple(sorted((size for size in sizes if prices[size] > 0), reverse=True))


class _UnassignedPieces:
    """Counts, by length, of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self._counts = +Counter(histogram)
        self._lengths = sorted(self._counts)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def take(
        self, capacity: int, slot_limits: Iterable[int], max_sequences: int
    ) -> Configuration:
        """Fill up to `max_sequences` identical sequences and return their configuration.

        Takes the longest piece within each slot limit, then the longest pieces that still fit.
        """
        pieces, remaining = Counter(), capacity
        for limit in chain(slot_limits, repeat(capacity)):
            if length := self._longest(min(limit, remaining), pieces):
                pieces[length] += 1
                remaining -= length
            elif limit >= remaining:
                break
        num_sequences = min(
            max_sequences,
            *(self._counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self._counts[length] -= count * num_sequences
            if not self._counts[length]:
                self._lengths.remove(length)
        return Configuration(dict(pieces), num_sequences)

    def take_all(self, capacity: int) -> Iterator[Configuration]:
        while self:
            yield self.take(capacity, [], self._counts[self._lengths[-1]])

    def _longest(self, limit: int, reserved: Counter) -> int:
        candidates = (
            self._lengths[i]
            for i in reversed(range(bisect_right(self._lengths, limit)))
        )
        return next(
            (
                length
                for length in candidates
                if self._counts[length] > reserved[length]
            ),
            0,
        )
