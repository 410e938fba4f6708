"""Byte-pair merging with a heap of adjacent pairs over a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

#: A heap entry is a pair's rank times this, plus the place of its left symbol.
PLACES = 1 << 32


def merge_pairs(symbols: list, rank: Callable) -> int:
    """Merge adjacent symbols in place, lowest rank first and leftmost among equals; return the number of merges.

    ``rank(joined, -1)`` gives a joined pair's rank times PLACES, or -1 if it
    cannot be merged. A merged pair stands at its left symbol's place and leaves
    None at the right one's. The time is n log n, so one very long run of
    characters does no harm.
    """
    end = len(symbols)
    following, before = list(range(1, end + 1)), list(range(-1, end - 1))
    current = [rank(a + b, -1) for a, b in zip(symbols, symbols[1:])]  # by the place of the left symbol
    current.append(-1)
    heap = [r + i for i, r in enumerate(current) if r >= 0]
    heapify(heap)
    merges = 0
    while heap:
        top = heappop(heap)
        i = top % PLACES
        if current[i] != top - i:
            continue  # one of the two has been merged since
        j = following[i]
        joined = symbols[i] = symbols[i] + symbols[j]
        symbols[j], current[i], current[j] = None, -1, -1
        merges += 1
        after = following[i] = following[j]
        if after < end:
            before[after] = i
            r = current[i] = rank(joined + symbols[after], -1)
            if r >= 0:
                heappush(heap, r + i)
        left = before[i]
        if left >= 0:
            r = current[left] = rank(symbols[left] + joined, -1)
            if r >= 0:
                heappush(heap, r + left)
    return merges
