"""One-dimensional cutting stock by column generation.

Given how many pieces there are of each length, find patterns (how many pieces of
each length share one sequence) and how often to use each, so that few sequences
hold all pieces.  The linear program over patterns starts from sequences of equal
pieces; a knapsack dynamic program prices new patterns with the program's dual
values until none pays any more.
"""

from __future__ import annotations

import numpy as np

Pattern = dict[int, int]


def valuable_patterns(values: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack dynamic programming: for each length, as a column, the most valuable
    pattern that holds a piece of it.  The best pattern of all is among them."""
    best = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            sums = best[room - lengths[:n]] + values[:n]
            k = sums.argmax()
            if sums[k] > best[room]:
                best[room], pick[room] = sums[k], k
    taken, sizes = pick.tolist(), lengths.tolist()
    columns = np.eye(len(sizes))
    for first, size in enumerate(sizes):
        room = capacity - size
        while room > 0:
            if (k := taken[room]) < 0:
                room -= 1
            else:
                columns[k, first] += 1
                room -= sizes[k]
    return columns


def first_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern for each length, filled up with shorter pieces of which enough are
    left, and how often to use it.  Together they hold all pieces, and as a pattern has
    no longer pieces than its own, they form a basis."""
    sizes, left = lengths.tolist(), demand.astype(float)
    basis, used = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    for own in reversed(range(len(sizes))):
        basis[own, own] = capacity // sizes[own]
        room, times = capacity % sizes[own], left[own] / basis[own, own]
        for k in reversed(range(own)):
            if sizes[k] <= room and (n := min(room // sizes[k], left[k] // times if times else 0)) > 0:
                basis[k, own] = n
                room -= int(n) * sizes[k]
                left[k] -= n * times
        used[own] = times
    return basis, used


def fractional_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int,
                        gap: float) -> tuple[np.ndarray, np.ndarray]:
    """The linear program's patterns (as columns) and how often it uses each.

    A revised simplex method whose basis holds one pattern for each length.  Each
    pricing gives many patterns, which enter as long as they still pay.  It ends when
    no pattern pays or the count is within `gap` of the pieces' total length."""
    basis, used = first_patterns(lengths, demand, capacity)
    inverse = np.linalg.inv(basis)
    enough = (1 + gap) * float(demand @ lengths) / capacity
    while used.sum() > enough:
        priced = valuable_patterns(inverse.sum(axis=0), lengths, capacity)  # each sequence costs 1
        entered = 0
        while entered < len(lengths) and used.sum() > enough:
            worth = inverse.sum(axis=0) @ priced
            if worth.max() <= 1 + gap / 10:
                break
            column = priced[:, worth.argmax()]
            direction = inverse @ column
            rising = direction > 1e-9
            ratios = np.full(len(used), np.inf)
            ratios[rising] = used[rising] / direction[rising]
            leaves = int(ratios.argmin())
            step = ratios[leaves]
            used = np.maximum(used - step * direction, 0)
            used[leaves] = step
            basis[:, leaves] = column
            row = inverse[leaves] / direction[leaves]
            inverse -= np.outer(direction, row)
            inverse[leaves] = row
            entered += 1
        if not entered:
            break
        inverse = np.linalg.inv(basis)  # sheds rounding errors
    return basis, used


def fill_tightly(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack the few pieces that rounding leaves: longest first, each into the
    sequence with the least room that holds it."""
    rooms: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            room = next((r for r in range(length, capacity + 1) if rooms[r]), None)
            pattern = rooms[room].pop() if room is not None else {}
            pattern[length] = pattern.get(length, 0) + 1
            rooms[(capacity if room is None else room) - length].append(pattern)
    return [p for same in rooms for p in same]


def patterns(histogram: dict[int, int], capacity: int, gap: float = 1e-3) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, with a place for every piece exactly once.

    histogram: number of pieces by length, 1 to capacity.  The program's counts are
    rounded down; what they leave is less than one sequence for each length and is
    packed directly.  Time and memory depend on the capacity only."""
    lengths = np.array(sorted(k for k, n in histogram.items() if n > 0 and k < capacity), dtype=np.int64)
    out: list[tuple[Pattern, int]] = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    if not len(lengths):
        return out
    left = {int(k): int(histogram[int(k)]) for k in lengths}
    basis, used = fractional_patterns(lengths, np.array(list(left.values()), float), capacity, gap)
    for column, times in zip(basis.T, used):
        pattern = {int(k): int(n) for k, n in zip(lengths, np.rint(column)) if n > 0}
        times = min(int(times + 1e-6), *(left[k] // n for k, n in pattern.items()))
        if times > 0:
            out.append((pattern, times))
            for k, n in pattern.items():
                left[k] -= n * times
    return out + [(p, 1) for p in fill_tightly(left, capacity)]
