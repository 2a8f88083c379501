"""Cutting-stock patterns for pieces of known lengths, by column generation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

#: Share of padding, or of a pattern's worth, that is not worth another pattern.
GAP = 0.001
#: Times that the knapsack prices new patterns.
TURNS = 60


def best_patterns(value: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every length the most valuable pattern that holds it, by knapsack dynamic programming.

    Returns the patterns (a column of counts each) and their values.
    """
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fits = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if fits:
            worth = value[:fits] + best[room - lengths[:fits]]
            k = int(worth.argmax())
            if worth[k] > best[room] + 1e-12:
                best[room], last[room] = worth[k], k
    patterns = np.eye(len(lengths))
    room, column = size - lengths, np.arange(len(lengths))
    while len(column):
        while (idle := (last[room] < 0) & (room > 0)).any():
            room = room - idle
        column, room = column[room > 0], room[room > 0]
        np.add.at(patterns, (last[room], column), 1)
        room = room - lengths[last[room]]
    return patterns, value + best[size - lengths]


def fill(room: int, left: dict[int, int]) -> list[int]:
    """Lengths from ``left`` whose sum comes closest to ``room`` without exceeding it.

    Bit n of ``reach`` says that some choice adds up to n. Copies of a length go in as
    bundles of 1, 2, 4 and so on, which make up every smaller number.
    """
    bundles, reach, mask = [], [1], (1 << room + 1) - 1
    for n in sorted(left, reverse=True):
        copies, bundle = min(left[n], room // n), 1
        while copies > 0 and not reach[-1] >> room & 1:
            bundles.append((n, min(bundle, copies)))
            reach.append(reach[-1] | reach[-1] << n * bundles[-1][1] & mask)
            copies, bundle = copies - bundle, 2 * bundle
    at, chosen = reach[-1].bit_length() - 1, []
    for k in range(len(bundles), 0, -1):
        if not reach[k - 1] >> at & 1:
            n, copies = bundles[k - 1]
            chosen += copies * [n]
            at -= copies * n
    return chosen


def first_basis(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns and times to start from: the longest piece left, filled up, while its pieces last.

    Each pattern uses up a length that no later one holds, so the patterns form a basis, and
    its inverse, the first value returned, follows row by row.
    """
    left, row = dict(zip(lengths.tolist(), demand.tolist())), {n: k for k, n in enumerate(lengths.tolist())}
    basis, times = np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths))
    inverse = np.eye(len(lengths))
    while left:
        longest = max(left)
        pattern = Counter({longest: 1})
        pattern.update(fill(size - longest, {n: math.ceil(c) - (n == longest) for n, c in left.items()}))
        often, scarce = min((left[n] / c, n) for n, c in pattern.items())
        for n, c in pattern.items():
            left[n] -= often * c
        used_up = [scarce, *(n for n in pattern if n != scarce and left[n] < 1e-9 * often)]
        for n, c in pattern.items():
            basis[row[n], row[used_up[0]]] = c
        times[row[used_up[0]]] = often
        for n in used_up[1:]:
            basis[row[n], row[n]] = size // n
        for k in (row[n] for n in used_up):
            earlier = np.flatnonzero(basis[k])
            earlier = earlier[earlier != k]
            inverse[k] = (inverse[k] - basis[k, earlier] @ inverse[earlier]) / basis[k, k]
        left = {n: c for n, c in left.items() if n not in used_up}
    return inverse, basis, times


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often each is cut, so that few sequences of ``size`` meet ``demand``.

    The linear program over all patterns is solved by the simplex method; patterns enter
    it as the knapsack prices them. It ends when no pattern is worth its sequence or the
    plan is close to one without padding; any stop on the way leaves a valid plan.
    """
    m = len(lengths)
    inverse, basis, times = first_basis(lengths, demand, size)
    price = inverse.sum(axis=0)
    for _ in range(TURNS):
        if times.sum() <= (1 + GAP) * (lengths @ demand) / size:
            break
        columns, worth = best_patterns(price, lengths, size)
        if worth.max() <= 1 + GAP:
            break
        for _ in range(m):
            worth = price @ columns
            k = int(worth.argmax())
            if worth[k] <= 1 + GAP / 2:
                break
            step = inverse @ columns[:, k]
            ratio = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
            row = int(ratio.argmin())
            amount = ratio[row]
            times = np.maximum(times - amount * step, 0)
            times[row] = amount
            pivot = inverse[row] / step[row]
            price = price + (1 - worth[k]) * pivot
            inverse -= np.outer(step, pivot)
            inverse[row] = pivot
            basis[:, row] = columns[:, k]
    return np.rint(basis).astype(np.int64), times


def cutting_plan(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (length to count) with the number of sequences each is cut into.

    Every piece of the histogram ``counts`` has exactly one place. The rounded linear
    program places nearly all; what rounding leaves, fewer sequences than there are
    distinct lengths, is filled one sequence at a time.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    plan = []
    if size in left:
        plan.append(({size: 1}, left.pop(size)))
    if left:
        lengths = np.array(sorted(left))
        patterns, times = solve_patterns(lengths, np.array([left[n] for n in lengths.tolist()], float), size)
        for column, n in zip(patterns.T, np.floor(times + 1e-6).astype(int).tolist()):
            pattern = {int(lengths[k]): int(column[k]) for k in np.flatnonzero(column)}
            n = min([n, *(left[length] // c for length, c in pattern.items())])
            if n:
                plan.append((pattern, n))
                for length, c in pattern.items():
                    left[length] -= n * c
    left = {n: c for n, c in left.items() if c}
    while left:
        pieces = [max(left)]
        left[pieces[0]] -= 1
        pieces += fill(size - pieces[0], {n: c for n, c in left.items() if c})
        for n in pieces[1:]:
            left[n] -= 1
        plan.append(({n: pieces.count(n) for n in pieces}, 1))
        left = {n: c for n, c in left.items() if c}
    return plan
