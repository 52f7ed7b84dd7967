"""Per-user session state for the streaming sessions job (runs on executors).

This module depends only on the standard library and pandas and is shipped to
Python workers by value, so executors need no installed copy of the library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A user's session ends after more than 30 minutes without any event.
SESSION_GAP_MS = 1_800_000


def merge_sessions(intervals: list[tuple[int, int, int, int]], gap: int) -> list[list[int]]:
    """Merge (start, end, events, plays) intervals whose distance is at most ``gap``."""
    merged: list[list[int]] = []
    for start, end, events, plays in sorted(intervals):
        if merged and start - merged[-1][1] <= gap:
            last = merged[-1]
            last[1] = max(last[1], end)
            last[2] += events
            last[3] += plays
        else:
            merged.append([start, end, events, plays])
    return merged


def update_user(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Merge one user's new rows into the user's sessions and emit them all, numbered."""
    user_id = int(key[0])
    intervals: list[tuple[int, int, int, int]] = []
    if state.exists:
        starts, ends, events, plays = state.get
        intervals.extend(zip(starts, ends, events, plays))
    for pdf in batches:
        for ts, is_play in zip(pdf["ts"].tolist(), pdf["is_play"].tolist()):
            intervals.append((int(ts), int(ts), 1, int(is_play)))
    merged = merge_sessions(intervals, SESSION_GAP_MS)
    state.update(tuple([int(s[i]) for s in merged] for i in range(4)))
    yield pd.DataFrame(
        {
            "user_id": [user_id] * len(merged),
            "session_number": list(range(1, len(merged) + 1)),
            "session_start": [s[0] for s in merged],
            "session_end": [s[1] for s in merged],
            "events": [s[2] for s in merged],
            "plays": [s[3] for s in merged],
        }
    )
