"""Packing pieces of whole-number lengths into as few bins as possible.

Pieces of one length are interchangeable, so the problem is a count for each
length, however many pieces there are. Bin completion takes the largest
length left, fills the room beside it with the least possible waste, and applies
the filling as often as the counts allow. Branch and bound then tries other
fillings, and fewer bins of each, at every step.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

EFFORT = 5000
"""Steps of the search for a packing with fewer bins."""


@dataclass(frozen=True)
class Filling:
    lengths: tuple[int, ...]
    """Lengths in one bin, in descending order."""
    bins: int
    """Number of bins filled this way."""


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Largest pieces first, each bin filled with the largest pieces that still fit."""
    counts, found = counts.copy(), []
    while counts.any():
        free, taken = capacity, []
        limit = capacity
        while (fits := np.flatnonzero(counts[1 : min(free, limit) + 1])).size:
            length = int(fits[-1]) + 1
            times = min(int(counts[length]), free // length)
            taken += [length] * times
            free -= length * times
            limit = length - 1
        found.append(apply(counts, tuple(taken)))
    return found


def apply(counts: np.ndarray, lengths: tuple[int, ...]) -> Filling:
    """Take the filling out of ``counts`` as often as they allow."""
    own, times = np.unique(lengths, return_counts=True)
    bins = int((counts[own] // times).min())
    counts[own] -= times * bins
    return Filling(lengths, bins)


def completions(counts: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Every filling that starts with the largest length left, least waste first, then largest pieces first.

    Each comes with as many bins as the counts allow, then with half as many,
    and so on down to one.
    """
    largest = int(np.flatnonzero(counts)[-1])
    left, free = counts.copy(), capacity - largest
    left[largest] -= 1
    lengths = np.flatnonzero(left[: free + 1]).tolist()
    most = [min(int(left[length]), free // length) for length in lengths]
    # Bit n of sums[i] tells whether the i smallest lengths can add up to n.
    sums, within = [1], (1 << (free + 1)) - 1
    for length, rest in zip(lengths, most, strict=True):
        reached, times = sums[-1], 1
        while rest:
            times = min(times, rest)
            reached |= reached << (times * length) & within
            rest, times = rest - times, 2 * times
        sums.append(reached)

    def adding_up(total: int, smallest: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        while total and sums[smallest] >> total & 1:
            smallest -= 1
            length = lengths[smallest]
            for times in range(min(most[smallest], total // length), 0, -1):
                if sums[smallest] >> (total - times * length) & 1:
                    for others in adding_up(total - times * length, smallest):
                        yield (length,) * times + others

    for total in range(free, -1, -1):
        if sums[-1] >> total & 1:
            for others in adding_up(total, len(lengths)):
                filling = apply(counts.copy(), (largest, *others))
                bins = filling.bins
                while bins:
                    yield Filling(filling.lengths, bins)
                    bins //= 2


@dataclass
class Step:
    """A packing in progress."""

    left: np.ndarray
    bins: int = 0
    last: Filling | None = None
    before: Step | None = None
    tried: int = 0
    """How many completions of it were followed."""

    def fillings(self) -> list[Filling]:
        found, step = [], self
        while step.last:
            found.append(step.last)
            step = step.before
        return found[::-1]


def complete_bins(counts: np.ndarray, capacity: int, effort: int = EFFORT) -> list[Filling]:
    """Fillings for all pieces; ``counts[n]`` is the number of pieces of length n, from 1 to ``capacity``.

    Starts from the best-fit packing as the incumbent. Branch and bound then
    looks for a packing with fewer bins: each step of every packing tried is
    taken up again in turn with its next completion, and is left as soon as it
    cannot beat the incumbent. The search ends when the incumbent is proven
    best, or after ``effort`` steps.
    """
    counts = np.asarray(counts, np.int64)
    incumbent, lowest = best_fit(counts, capacity), least_bins(counts, capacity)
    fewest = sum(filling.bins for filling in incumbent)
    waiting = deque([Step(counts)])
    while waiting and fewest > lowest and effort > 0:
        step = waiting.popleft()
        while effort > 0 and step.bins + least_bins(step.left, capacity) < fewest:
            if not step.left.any():
                incumbent, fewest = step.fillings(), step.bins
                break
            effort -= 1
            filling = next(islice(completions(step.left, capacity), step.tried, None), None)
            if filling is None:
                break
            step.tried += 1
            waiting.append(step)
            left = step.left.copy()
            np.subtract.at(left, list(filling.lengths), filling.bins)
            step = Step(left, step.bins + filling.bins, filling, step)
    return incumbent


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins.

    The bins hold all pieces' total. For each ``small`` up to half a bin: pieces that leave less room than
    ``small`` fill a bin alone, other pieces over half a bin take one each,
    and pieces from ``small`` to half a bin need the room beside those or more bins.
    """
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    small = np.arange(1, half + 1)
    large = number[-1] - number[half]
    beside = (number[capacity - small] - number[half]) * capacity - (total[capacity - small] - total[half])
    excess = total[half] - total[small - 1] - beside
    return max(-(-int(total[-1]) // capacity), int(large + np.maximum(0, -(-excess // capacity)).max(initial=0)))
