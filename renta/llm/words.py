"""Splitting a column of texts into words once per distinct word.

Texts repeat their words, so the costly work per word (hashing, encoding,
scoring) is done for each distinct word of a batch and gathered back with
numpy.  Everything here runs inside a task on one Arrow batch; the batches are
cut into slices of bounded size first.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text forms a slice of its own.
SLICE_BYTES = 2_000_000


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Return freed memory to the system: Python workers live on between tasks, and beside each other."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into runs of at most ``max_bytes`` (or one text); null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    give_back()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each text starts (and the end)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range offsets[i]:offsets[i+1]; an empty range gives 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words between ASCII white space: the code of every word, the offset of each text's words, the distinct words."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    coded = flat.dictionary_encode()
    codes, vocabulary = np.asarray(coded.indices), coded.dictionary.to_pylist()
    if "" in vocabulary:  # before leading and after trailing white space
        real = codes != vocabulary.index("")
        kept = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(real, out=kept[1:])
        codes, offsets = codes[real], kept[offsets]
    return codes, offsets, vocabulary


def gather(flat: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists flat[starts[r]:starts[r+1]] of ``rows`` one after another, and the offset at which each starts (and the end)."""
    first = starts[rows]
    offsets = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(starts[rows + 1] - first, out=offsets[1:])
    at = np.repeat(first - offsets[:-1], np.diff(offsets))
    at += np.arange(offsets[-1])
    return flat[at], offsets


_IN_USE: list[WordValues | WordLists] = []


def _take_turn(table: WordValues | WordLists) -> None:
    """A Python worker serves one job after another: only the table in use keeps its words."""
    if _IN_USE and _IN_USE[0] is not table:
        _IN_USE[0].clear()
    _IN_USE[:] = [table]


class WordValues:
    """A fixed number of values per distinct word, remembered between batches of one Python worker."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 150_000):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.values: np.ndarray | None = None

    def of(self, words: list[str]) -> np.ndarray:
        """Values of ``words``, in order."""
        _take_turn(self)
        if len(self.rows) > self.limit:  # only saves work: forgotten words are computed again
            self.clear()
        known = self.rows
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new or self.values is None:
            made = self.compute(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.values = made if self.values is None else np.concatenate([self.values, made])
        return self.values[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]


class WordLists:
    """A list of numbers per distinct word (such as its token ids), remembered between batches."""

    def __init__(self, compute: Callable[[list[str]], list[list[int]]], dtype=np.int32, limit: int = 150_000):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat = np.zeros(0, self.dtype)
        self.starts = np.zeros(1, np.int64)
        self.used = np.zeros(0, np.int32)

    def index(self, words: list[str]) -> np.ndarray:
        """Row of each word, for ``gather``; rows hold until the next call of ``trim``."""
        known = self.rows
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            made = self.compute(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(made), self.dtype, ends[-1] - len(self.flat))])
            self.starts = np.concatenate([self.starts, ends])
            self.used = np.concatenate([self.used, np.zeros(len(new), np.int32)])
        rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        self.used[rows] += 1
        return rows

    def trim(self) -> None:
        """Past the limit, forget words that only one batch had, or all if most had more; they are computed again when met."""
        _take_turn(self)
        if len(self.rows) <= self.limit:
            return
        kept = np.flatnonzero(self.used > 1)
        words = list(self.rows)
        flat, starts = self.gather(kept)
        self.clear()
        if 2 * len(kept) < self.limit:
            self.rows = {words[i]: row for row, i in enumerate(kept.tolist())}
            self.flat, self.starts, self.used = flat, starts, np.ones(len(kept), np.int32)

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``rows`` one after another, and the offset at which each starts (and the end)."""
        return gather(self.flat, self.starts, rows)
