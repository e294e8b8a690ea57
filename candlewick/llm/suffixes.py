"""Suffix arrays by grouping, in linear time and without recursion."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    ``symbols`` are non-negative integers of which the last is the only 0.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are taken
    from the largest down; each member points to the nearest suffix before it
    that is in a lower group, and suffixes pointed at move up into a group of
    their own, the higher the more members point at them. Then the order within
    groups follows from the suffixes already placed, smallest first: those just
    before a placed suffix, along the same pointers, are the next of their groups.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    _, first, which = np.unique(symbols[order], return_index=True, return_inverse=True)
    start_of = np.empty(n, np.int64)
    start_of[order] = first[which]
    group = start_of.tolist()
    ends = np.append(first[1:], n) - 1
    members: dict[int, list[int]] = {}
    start_at_end, end_of = {}, {}
    ordered = order.tolist()
    for start, end in zip(first.tolist(), ends.tolist()):
        members[start] = ordered[start : end + 1]
        start_at_end[end], end_of[start] = start, end

    before = [-1] * n
    end = n - 1
    while end >= 0:
        start = start_at_end[end]
        pointed: dict[int, int] = {}
        for i in sorted(x for x in members.pop(start) if group[x] == start):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), moved in sorted(moves.items()):
            last = end_of[old]
            new = last - len(moved) + 1
            if new == old:
                continue
            for j in moved:
                group[j] = new
            members[new] = moved
            start_at_end[last], end_of[new] = new, last
            start_at_end[new - 1], end_of[old] = old, new - 1
        end = start - 1

    result, placed, free = [0] * n, [False] * n, {}
    result[0], placed[n - 1] = n - 1, True
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not placed[j]:
            start = group[j]
            place = free.get(start, start)
            result[place], free[start], placed[j] = j, place + 1, True
            j = before[j]
    return np.array(result, np.int64)
