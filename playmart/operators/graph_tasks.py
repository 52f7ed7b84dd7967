"""The parts of the graph operators that run inside tasks, on Arrow data.

This module depends only on the standard library, numpy and pyarrow and is
shipped to Python workers by value, so executors need no installed copy of the
library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs of sets that are held at once while they are counted.
PAIRS_AT_ONCE = 4_000_000


def count_shared(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pairs of sets, one of block ``low`` and one of block ``high``, with at least ``least`` common members.

    A set may come in several rows, each with some of its ``members``.
    """
    table = pa.Table.from_batches(batches)
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    names = table["id"].combine_chunks().dictionary_encode()
    codes, names = names.indices.to_numpy().astype(np.int64), names.dictionary
    sizes = np.zeros(len(names), np.int64)
    sizes[codes] = table["size"].to_numpy()
    lists = table["members"].combine_chunks()
    row, members = pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
    owners, block = codes[row], table["block"].to_numpy()[row]

    ours = np.flatnonzero(block == low)
    ours = ours[np.argsort(owners[ours], kind="stable")]
    theirs = np.flatnonzero(block == high)
    theirs = theirs[np.argsort(members[theirs])]
    held, other_owners = members[theirs], owners[theirs]
    start = np.searchsorted(held, members[ours], "left")
    meets = np.searchsorted(held, members[ours], "right") - start

    owners = owners[ours]
    ends = np.flatnonzero(np.diff(owners, append=-1)) + 1
    steps = np.cumsum(meets)[ends - 1] // PAIRS_AT_ONCE
    ends = ends[np.flatnonzero(np.diff(steps, append=-1))]  # whole sets only, so that every count is final
    for begin, end in zip([0, *ends[:-1]], ends):
        n = meets[begin:end]
        place = np.repeat(start[begin:end] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        a, b = np.repeat(owners[begin:end], n), other_owners[place]
        pairs = a * len(names) + b
        pairs, shared = np.unique(pairs[a < b] if low == high else pairs, return_counts=True)
        a, b = np.divmod(pairs[shared >= least], len(names))
        columns = [names.take(pa.array(a)), names.take(pa.array(b)), shared[shared >= least], sizes[a], sizes[b]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "shared", "size_a", "size_b"])


def without_circles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out edges whose two ends the edges before them connect already."""
    parent: dict = {}

    def root(v):
        while (up := parent.get(v, v)) != v:
            parent[v] = v = parent.get(up, up)
        return v

    for batch in batches:
        kept = []
        for i, ends in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
            a, b = map(root, ends)
            if a != b:
                parent[a] = b
                kept.append(i)
        yield batch.take(pa.array(kept, pa.int64()))
