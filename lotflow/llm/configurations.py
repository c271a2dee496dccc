"""Plans for packing many lengths into bins, from the histogram of lengths alone.

A configuration is a multiset of lengths that fits one bin.  The linear program
over all configurations asks for the smallest total of (fractional) uses that
cover every length's count.  Multiplicative weights solve it approximately: each
round prices the lengths by how poorly they are covered so far, a knapsack
dynamic program finds for every length the most valuable configuration that
holds it, and those near the best are used.  The fractional uses are then
rounded down, and what is left is placed by best fit, equal bins together.

Size and time depend on the number of distinct lengths, not on the counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: Share of a length's count that one round may cover, and rounds at most.
SHARE = 0.03
ROUNDS = 200
#: How fast a length's price falls as it is covered ahead of the others.
STEP = 10.0
#: Configurations worth less than this share of a round's best one are not used.
NEAR_BEST = 0.999

#: A configuration's lengths, longest first, and how many bins use it.
Plan = list[tuple[tuple[int, ...], int]]


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price for every capacity, and the place of the longest length that ends such a filling (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    backwards, prices = lengths[::-1], prices[::-1]
    for room in range(int(lengths[0]), capacity + 1):
        skip = len(lengths) - fitting[room]
        values = best[room - backwards[skip:]] + prices[skip:]
        k = int(values.argmax())
        best[room], last[room] = values[k], fitting[room] - 1 - k
    return best, last


def _fillings(firsts: np.ndarray, lengths: np.ndarray, last: np.ndarray, capacity: int) -> np.ndarray:
    """The best configuration with each first length: a row of places, -1 after its end."""
    columns, room = [firsts], capacity - lengths[firsts]
    while (held := last[room]).max() >= 0:
        columns.append(held)
        room = room - np.where(held >= 0, lengths[held], 0)
    return np.sort(np.stack(columns, axis=1), axis=1)[:, ::-1]


def fractional_uses(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Configurations (places of their lengths) and how often the program uses them."""
    uses, covered = defaultdict(float), np.zeros(len(lengths))
    for _ in range(ROUNDS):
        if not (wanting := covered < 1 - 1e-9).any():
            break
        prices = np.where(wanting, lengths * np.exp(-STEP * (covered - covered[wanting].mean())), 0.0)
        best, last = _knapsack(lengths, prices, capacity)
        worth = np.where(wanting, prices + best[capacity - lengths], 0.0)
        firsts = np.flatnonzero(worth >= NEAR_BEST * worth.max())
        fillings = _fillings(firsts, lengths, last, capacity)
        often = (1 - covered[firsts]) * counts[firsts] / (fillings == firsts[:, None]).sum(axis=1)
        held = fillings >= 0
        gained = np.bincount(fillings[held], np.broadcast_to(often[:, None], held.shape)[held], len(lengths)) / counts
        touched = wanting & (gained > 0)
        scale = (np.minimum(SHARE, 1 - covered[touched]) / gained[touched]).min()
        covered += scale * gained
        for row, n in zip(fillings.tolist(), (scale * often).tolist()):
            uses[tuple(k for k in row if k >= 0)] += n
    return uses


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Plan:
    """Places what is left, longest first, into the fullest bins that still have room."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, bool)
    for k in range(len(lengths) - 1, -1, -1):
        length, n = int(lengths[k]), int(left[k])
        while n:
            roomy = rooms[length:]
            room = length + int(roomy.argmax())
            if not rooms[room]:
                room, (held, bins) = capacity, ((), n)
            else:
                held, bins = open_bins[room].pop()
                rooms[room] = bool(open_bins[room])
            each = min(room // length, n)
            filled = min(bins, n // each)
            if bins > filled and room < capacity:
                open_bins[room].append((held, bins - filled))
                rooms[room] = True
            open_bins[room - each * length].append((held + (length,) * each, filled))
            rooms[room - each * length] = True
            n -= each * filled
    return [group for groups in open_bins.values() for group in groups]


def plan_bins(histogram: dict[int, int], capacity: int) -> Plan:
    """Bins for ``histogram`` (length: count), all lengths from 1 to ``capacity``."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()])
    left, plan = counts.copy(), []
    uses = fractional_uses(lengths, counts.astype(float), capacity)
    for held, often in sorted(uses.items(), key=lambda use: (-use[1], use[0])):
        held_counts = Counter(held)
        n = min(int(often), *(int(left[k]) // c for k, c in held_counts.items()))
        if n:
            for k, c in held_counts.items():
                left[k] -= n * c
            plan.append((tuple(int(lengths[k]) for k in held), n))
    return plan + _best_fit(lengths, left, capacity)
