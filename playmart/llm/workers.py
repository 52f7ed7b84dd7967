"""Helpers for code that runs inside Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def kept(key: object, make: Callable[[], object]) -> object:
    """The object made for ``key``, kept for the life of the worker process.

    Functions shipped by value get fresh module globals in every task, so
    models and memo tables that should outlive a task are held on ``sys``.
    """
    store = vars(sys).setdefault("_playmart_kept", {})
    if key not in store:
        store[key] = make()
    return store[key]


def gather(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of a flat array, put one after another, and the size of each.

    ``sizes`` are those of all runs in ``values``; ``rows`` names the wanted ones.
    """
    starts, wanted = np.cumsum(sizes) - sizes, sizes[rows]
    parts = []
    for i in range(0, len(rows), 1 << 20):
        n, at = wanted[i : i + (1 << 20)], starts[rows[i : i + (1 << 20)]]
        parts.append(values[np.arange(n.sum()) + np.repeat(at - np.cumsum(n) + n, n)])
    return np.concatenate(parts) if parts else values[:0], wanted


class WordTable:
    """Values of words, worked out once for each different word and kept in flat arrays.

    ``compute`` takes a list of different words and returns their values, one
    word after another, and how many each has. When words and values would
    outgrow ``limit`` bytes, only the words in use are kept.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 40_000_000) -> None:
        self.compute = compute
        self.limit = limit
        self.words = pa.array([], pa.binary())
        self.values, self.sizes = compute([])

    def results(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``words``, one word after another, and how many each has."""
        coded = words.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.words)
        unknown = at.is_null()
        at = at.fill_null(0).to_numpy().copy()
        if pc.any(unknown).as_py():
            missing = unknown.to_numpy(zero_copy_only=False)
            if self.words.nbytes + self.values.nbytes + self.sizes.nbytes > self.limit:
                used = at[~missing]
                self.words = self.words.take(pa.array(used))
                self.values, self.sizes = gather(self.values, self.sizes, used)
                at[~missing] = np.arange(len(used))
            new = coded.dictionary.filter(unknown)
            at[missing] = len(self.words) + np.arange(len(new))
            values, sizes = self.compute(new.to_pylist())
            self.words = pa.concat_arrays([self.words, new])
            self.values, self.sizes = np.concatenate([self.values, values]), np.concatenate([self.sizes, sizes])
        return gather(self.values, self.sizes, at[coded.indices.to_numpy()])

    def by_text(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of all texts, and where each text's end."""
        values, sizes = self.results(texts.flatten())
        ends = np.cumsum(texts.value_lengths().to_numpy())
        return values, np.append(0, np.cumsum(sizes))[ends]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(column: pa.Array) -> pa.ListArray:
    """The words of each text as UTF-8 bytes, parted by ASCII white space; null has none, and some words may be empty."""
    return pc.ascii_split_whitespace(column.fill_null("")).cast(pa.list_(pa.binary()))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes, null as the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
