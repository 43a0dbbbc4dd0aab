"""Bin packing of a length histogram using the configuration linear program (Gilmore and Gomory).

A configuration is a combination of piece lengths that fits in one sequence. The LP minimizes the
number of sequences needed to cover the histogram. Runtime depends on the sequence capacity, not on
the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

LENGTH_CLASSES = 128
LEARNING_RATE = 0.25
SWEEPS = 40

# The piece lengths in one sequence, in descending order.
Configuration = tuple[int, ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, using every piece exactly once.

    The LP is solved over classes of similar lengths. Each configuration's count is then rounded
    down, and its classes are replaced with actual lengths. Leftover pieces in a class start new
    sequences, which are filled as tightly as the remaining pieces allow.

    Filling a configuration's last position by best fit minimizes padding when short pieces are
    common, but exhausts them when they are scarce. Rounding is run with and without this step, and
    the plan with fewer sequences is returned.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    num_classes = min(capacity, LENGTH_CLASSES)
    class_by_length = {
        length: max(round(length * num_classes / capacity), 1) for length in histogram
    }
    demand = np.bincount(
        list(class_by_length.values()), list(histogram.values()), num_classes + 1
    )
    solution = solve_configuration_program(demand).most_common()
    plans = []
    for keep_last in (False, True):
        state = _PackingState(histogram, class_by_length, capacity, keep_last)
        for leading_class in range(num_classes, 0, -1):
            for configuration, num_sequences in solution:
                if configuration[0] == leading_class:
                    state.use(configuration, int(num_sequences))
            state.use((leading_class,), int(demand[leading_class]))
        plans.append(state.plan)
    return min(plans, key=Counter.total)


def solve_configuration_program(demand: np.ndarray) -> Counter[Configuration]:
    """Compute a fractional cover of `demand[size]` items per size using multiplicative weights.

    Each size has a weight. Each iteration adds the highest-value configuration at prices of
    weight / demand, then lowers the weights of its sizes according to the coverage added (Garg and
    Könemann, 2007; Young, 2001). The demand is covered `SWEEPS` times, then scaled down.
    """
    clipped_demand = np.maximum(demand, 1)
    coverage = np.where(demand > 0, 0.0, SWEEPS)
    solution = Counter()
    while (is_unmet := coverage < SWEEPS - 1e-9).any():
        weights = np.exp(-LEARNING_RATE * coverage) * is_unmet
        configuration = find_best_configuration(weights * np.arange(len(demand)))
        sizes, counts = np.unique(configuration, return_counts=True)
        step = (
            np.minimum(1, SWEEPS - coverage[sizes]) * clipped_demand[sizes] / counts
        ).min()
        coverage[sizes] += step * counts / clipped_demand[sizes]
        solution[configuration] += step / SWEEPS
    return solution


def find_best_configuration(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack problem with capacity len(prices) - 1 and return the sizes."""
    best_value = np.zeros(len(prices))
    last_size = [0] * len(prices)
    for space in range(1, len(prices)):
        candidates = prices[space:0:-1] + best_value[:space]
        remainder = int(candidates.argmax())
        best_value[space], last_size[space] = candidates[remainder], space - remainder
    sizes, space = [], len(prices) - 1
    while space:
        sizes.append(last_size[space])
        space -= last_size[space]
    return tuple(sorted((size for size in sizes if prices[size] > 0), reverse=True))


class _PackingState:
    """Tracks the remaining pieces and the packing plan built so far."""

    def __init__(
        self,
        histogram: Mapping[int, int],
        class_by_length: dict[int, int],
        capacity: int,
        keep_last: bool,
    ):
        self.plan: Counter[Configuration] = Counter()
        self._left = Counter(histogram)
        self._lengths = sorted(histogram)
        self._classes = class_by_length
        self._capacity = capacity
        self._keep_last = keep_last
        self._class_width = max(capacity / LENGTH_CLASSES, 1)

    def use(self, configuration: Configuration, max_sequences: int) -> None:
        """Plan up to `max_sequences` of `configuration`, until its first class is exhausted."""
        while max_sequences and (selected := self._real_lengths(configuration)):
            repeats = min(
                max_sequences,
                *(self._left[length] // count for length, count in selected.items()),
            )
            self.plan[tuple(sorted(selected.elements(), reverse=True))] += repeats
            max_sequences -= repeats
            for length, count in selected.items():
                self._left[length] -= count * repeats
                if not self._left[length]:
                    self._lengths.remove(length)

    def _real_lengths(self, configuration: Configuration) -> Counter[int]:
        """Select actual lengths for a configuration, then fill the remaining space by best fit."""
        selected, space = Counter(), self._capacity
        fixed_classes = (
            configuration if self._keep_last else configuration[:-1] or configuration
        )
        for i, length_class in enumerate(fixed_classes):
            length = self._pick(length_class, configuration[i + 1 :], space, selected)
            if length is None:
                break
            selected[length] += 1
            space -= length
        return selected and selected + Counter(self._best_fit(space, selected))

    def _pick(
        self,
        length_class: int,
        next_classes: Configuration,
        space: int,
        selected: Counter[int],
    ) -> int | None:
        """Return the most frequent length in a class that leaves the space `next_classes` need."""
        low = bisect_left(self._lengths, length_class, key=self._classes.get)
        high = bisect_right(self._lengths, length_class, key=self._classes.get)
        ideal_length = space - sum(next_classes) * self._class_width

        def score_length(length: int) -> tuple[float, int, int]:
            deviation = max(
                abs(length - ideal_length) - len(next_classes) * self._class_width / 2,
                0,
            )
            complement_count = (
                self._left[space - length]
                if len(next_classes) == 1
                else self._left[length]
            )
            return -deviation, min(self._left[length], complement_count), -length

        candidates = (length for length in self._lengths[low:high] if length <= space)
        available = (
            length for length in candidates if self._left[length] > selected[length]
        )
        return max(available, key=score_length, default=None)

    def _available(self, space: int, selected: Counter[int]) -> Iterator[int]:
        """Yield the lengths of the unselected pieces that fit in `space`, longest first."""
        for i in reversed(range(bisect_right(self._lengths, space))):
            length = self._lengths[i]
            yield from [length] * min(
                self._left[length] - selected[length], space // length
            )

    def _best_fit(self, space: int, selected: Counter[int]) -> Sequence[int]:
        """Return the lengths that fill `space` most tightly, preferring longer pieces.

        Solves subset sum with a bitset: bit n of `sums` is set if a total of n is reachable.
        """
        sums, history, mask = 1, [], (2 << space) - 1
        for length in self._available(space, selected):
            history.append((length, sums))
            sums |= (sums << length) & mask
            if sums >> space:
                break
        subset, total = [], sums.bit_length() - 1
        for length, prev_sums in reversed(history):
            if not prev_sums >> total & 1:
                subset.append(length)
                total -= length
        return subset
