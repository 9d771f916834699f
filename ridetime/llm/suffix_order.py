"""Suffix order by grouping suffixes on their longest Lyndon prefix."""

from __future__ import annotations

import numpy as np


def suffix_order(strings: list[bytes]) -> list[int]:
    """Positions of all suffixes of ``strings``, smallest suffix first.

    Positions count through the strings laid end to end, each followed by one
    end mark that sorts before every byte; ties follow no fixed order.

    A suffix is its longest Lyndon prefix followed by the next smaller suffix.
    The first pass finds both for each suffix, from the right, by jumping over
    smaller-suffix pointers, and chains the suffixes that one suffix closes.
    Suffixes with equal Lyndon prefixes form a group, and groups sort as their
    prefixes do. The second pass walks the order as it grows: each suffix puts
    those it closes on the next free place of their groups. No group is sorted
    or renamed.
    """
    total = sum(map(len, strings)) + len(strings)
    closes, following = [-1] * total, [-1] * total
    prefixes: list[bytes] = []
    base = 0
    for text in strings:
        size = len(text)
        stop, prefix = [size] * (size + 1), [b""] * (size + 1)
        for i in range(size - 1, -1, -1):
            j = i + 1
            word = text[i:j]
            while j < size and word < prefix[j]:
                j = stop[j]
                word = text[i:j]
            stop[i], prefix[i] = j, word
            following[base + i] = closes[base + j]
            closes[base + j] = base + i
        prefixes += prefix
        base += size + 1
    groups = sorted(set(prefixes))
    number = dict(zip(groups, range(len(groups))))
    group = list(map(number.__getitem__, prefixes))
    sizes = np.bincount(group, minlength=len(groups))
    free = (np.cumsum(sizes) - sizes).tolist()
    order = [0] * total
    base = 0
    for text in strings:
        base += len(text) + 1
        order[free[0]] = base - 1
        free[0] += 1
    for suffix in order:
        closed = closes[suffix]
        while closed >= 0:
            place = free[group[closed]]
            order[place] = closed
            free[group[closed]] = place + 1
            closed = following[closed]
    return order
