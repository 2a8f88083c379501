"""Pack tokenized documents into few sequences: linear grouping of long pieces, best fit for short ones.

Long pieces are sorted by length and dealt into groups of equal size, each rounded up to its
longest piece. With so few sizes a linear program finds nearly optimal fillings. The pieces
themselves then take the places of their group, which leaves gaps, and the short pieces go
where they fit most tightly.

The plan works on the histogram of lengths. Sequences that hold the same lengths are one
line of it, so it stays small however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

from tickwise.llm.cutting_stock import solve_patterns

#: Groups of long pieces, and so sizes in the linear program.
GROUPS = 400
#: Pieces of up to this share of a sequence are short.
SHORT = 1 / 4


class LengthQueue:
    """Lengths with their counts, taken longest first."""

    def __init__(self, counts: dict[int, int]):
        self.left = sorted((n, c) for n, c in counts.items() if c)

    def take(self, most: int) -> tuple[int, int]:
        """The longest length left and how many of it there are, up to ``most``."""
        length, count = self.left.pop()
        if count > most:
            self.left.append((length, count - most))
        return length, min(count, most)


def equal_groups(counts: dict[int, int], groups: int) -> list[dict[int, int]]:
    """Lengths, longest first, dealt into groups that hold equally many pieces, give or take one."""
    total, queue, done, result = sum(counts.values()), LengthQueue(counts), 0, []
    for g in range(1, min(groups, total) + 1):
        group, end = Counter(), total * g // min(groups, total)
        while done < end:
            length, count = queue.take(end - done)
            group[length] += count
            done += count
        result.append(dict(group))
    return result


def place_groups(counts: dict[int, int], size: int) -> tuple[list[tuple[Counter, int]], Counter]:
    """Fillings for long pieces with how often each occurs, and the pieces that rounding left over."""
    merged: dict[int, Counter] = {}
    for group in equal_groups(counts, GROUPS):
        merged.setdefault(max(group), Counter()).update(group)
    sizes = sorted(merged)
    patterns, times = solve_patterns(np.array(sizes), np.array([merged[n].total() for n in sizes], float), size)
    queues = {n: LengthQueue(merged[n]) for n in sizes}
    open_places = {n: merged[n].total() for n in sizes}
    fillings = []
    for column, often in zip(patterns.T, np.floor(times + 1e-6).astype(int).tolist()):
        slots = [sizes[k] for k in np.flatnonzero(column) for _ in range(int(column[k]))]
        often = min([often, *(open_places[n] // slots.count(n) for n in set(slots))])
        if not often:
            continue
        # Every slot takes a run of its group; the filling changes only where one of the runs changes its length.
        runs = []
        for n in slots:
            open_places[n] -= often
            at = 0
            while at < often:
                length, count = queues[n].take(often - at)
                runs.append((at, length, 1))
                at += count
                runs.append((at, length, -1))
        held, ends = Counter(), sorted({at for at, _, _ in runs})
        changes = {at: [r for r in runs if r[0] == at] for at in ends}
        for at, until in zip(ends, ends[1:]):
            for _, length, change in changes[at]:
                held[length] += change
            fillings.append((+held, until - at))
    rest = Counter()
    for queue in queues.values():
        rest.update(dict(queue.left))
    return fillings, rest


def best_fit(fillings: list[tuple[Counter, int]], counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Put the pieces of ``counts``, longest first, where the least room is left that holds them.

    Sequences filled alike are treated together: a piece that went into the tightest gap
    leaves a gap that is tighter still, so equal pieces fill one sequence after the other.
    """
    gaps = sorted((size - sum(n * c for n, c in held.items()), i) for i, (held, _) in enumerate(fillings))
    fillings = list(fillings)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            at = bisect_left(gaps, (length, -1))
            if at == len(gaps):
                fillings.append((Counter(), -(-count // (size // length))))
                gaps.append((size, len(fillings) - 1))
            gap, i = gaps.pop(at)
            held, often = fillings[i]
            copies = min(gap // length, count)
            full = min(often, count // copies)
            fillings[i] = (held + Counter({length: copies}), full)
            insort(gaps, (gap - copies * length, i))
            if often > full:
                fillings.append((held, often - full))
                insort(gaps, (gap, len(fillings) - 1))
            count -= full * copies
    return [(dict(held), often) for held, often in fillings]


def grouped_plan(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Fillings (length to count) that place every piece of the histogram once, each with how often it occurs.

    Lengths are from 1 to ``size``. An empty histogram gives an empty plan.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    full = [({size: 1}, left.pop(size))] if size in left else []
    long = {n: c for n, c in left.items() if n > size * SHORT}
    fillings, rest = place_groups(long, size) if long else ([], Counter())
    return full + best_fit(fillings, rest + Counter({n: c for n, c in left.items() if n not in long}), size)
