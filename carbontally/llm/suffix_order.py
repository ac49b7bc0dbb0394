"""Suffix sorting in linear time by grouping, after Baier (2016)."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of ``symbols`` in lexicographic order.

    The first phase sorts suffixes into groups of equal Lyndon prefixes. It
    takes groups in descending order; each member points to the nearest
    earlier suffix of a smaller group, and suffixes that got such pointers
    move into new groups just above their old ones, the further the more
    pointers they got. The second phase goes through the order from its start
    and emits, by the same pointers, the next suffix of each group. Nothing is
    renamed or sorted again. A suffix that is a prefix of another comes first.
    """
    n = len(symbols) + 1
    text = np.append(np.unique(symbols, return_inverse=True)[1] + 1, 0) if n > 1 else np.zeros(1, int)
    by_symbol = np.argsort(text, kind="stable")
    starts = np.searchsorted(text[by_symbol], text)
    order, group = by_symbol.tolist(), starts.tolist()
    place = np.argsort(by_symbol).tolist()
    size = np.bincount(starts, minlength=n).tolist()
    before = [-1] * n
    end = n
    while end > 0:
        low = group[order[end - 1]]
        members = order[low:end]
        if len(members) > 1:
            members.sort()
        pointers: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        levels: dict[int, list[int]] = {}
        for j, count in pointers.items():
            levels.setdefault(count, []).append(j)
        for count in sorted(levels, reverse=True):
            moved = levels[count]
            for j in moved:  # to the upper end of its group
                g = group[j]
                size[g] -= 1
                k, p = g + size[g], place[j]
                other = order[k]
                order[k], order[p], place[j], place[other] = j, other, k, p
            fresh = [g + size[g] for g in (group[j] for j in moved)]
            for j, g in zip(moved, fresh):
                if group[j] != g:
                    group[j] = g
                size[g] += 1
        end = low
    out, filled, done = [0] * n, [0] * n, [False] * n
    out[0], done[n - 1], filled[group[n - 1]] = n - 1, True, 1
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not done[j]:
            g = group[j]
            out[g + filled[g]] = j
            filled[g] += 1
            done[j] = True
            j = before[j]
    return np.array(out[1:], np.int64)
