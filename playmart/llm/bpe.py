"""Byte-pair merging with a heap of adjacent pairs over a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush


def merge(symbols: Sequence[str], rank: Callable[[str, str], int | None]) -> tuple[int, list[str]]:
    """Merge adjacent symbols, lowest rank first and leftmost first among equals.

    ``rank(a, b)`` is the merge rank of the pair, or None when it never
    merges. Returns the number of merges and the symbols that remain.
    """
    parts: list[str | None] = list(symbols)
    n = len(parts)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank(parts[i], parts[i + 1])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, a, b = heappop(heap)
        j = after[i] if parts[i] == a else n
        if j >= n or parts[j] != b:  # one side has merged with another neighbour since
            continue
        merges += 1
        joined = parts[i] = a + b
        parts[j] = None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := rank(joined, parts[k])) is not None:
                heappush(heap, (r, i, joined, parts[k]))
        h = before[i]
        if h >= 0 and (r := rank(parts[h], joined)) is not None:
            heappush(heap, (r, h, parts[h], joined))
    return merges, [p for p in parts if p is not None]
