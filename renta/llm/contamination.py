"""Benchmark items in documents, also with other numbers, names and units.

Words are put into a template: numbers, capitalised words and units become
typed slots, all others are lower-cased without punctuation.  In a second
template capitalised words are lower-cased too, so that text in capitals or in
lower case only is matched by its words.  Windows made mostly of numbers and
units are compared word by word instead.  Scripts written without spaces count
each character as a word.  All windows are looked
up by hash among those of the benchmark.  An item is found
where enough of its words are covered and the slots agree: the same value in
the item always stands for the same value in the document, and the reverse.
Each place where a document holds an item is judged by itself.  Items shorter
than a window are looked up whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.tables import stored
from renta.llm.words import WordValues, slices, split_words

NUMBER = regex.compile(r"[+-]?\p{Sc}?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
UNITS = frozenset("mm cm m km in inch inches ft feet foot yd yards mile miles g kg mg lb lbs pounds oz ounces t tons l ml litres "
                  "liters gallons s sec seconds min minutes h hours days weeks months years dollars euros cents percent degrees".split())
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3
#: Characters of scripts written without spaces, and the punctuation around them.
UNSPACED = r"\p{P}*([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])\p{P}*"
#: Shorter items are common speech inside a text; they count only where they are all of it.
LEAST_WORDS = 4
#: Benchmark text bytes looked up in one pass over the documents.
PASS_BYTES = 50_000_000


def _bare(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}«»„“”‘’¿¡*#$%&|<>-–—")


def _templated(words: list[str]) -> np.ndarray:
    """The slot type or hash of each word: with name slots, with names lower-cased, and without any slots."""
    made = []
    for word in words:
        bare = _bare(word)
        lower = bare.lower()
        literal = xxhash.xxh3_64_intdigest(lower) | 4
        plain = NUMBER_SLOT if NUMBER.fullmatch(bare) else UNIT_SLOT if lower in UNITS else literal
        made.append((NAME_SLOT if plain > NAME_SLOT and bare[:1].isupper() else plain, plain, literal))
    return np.array(made, np.uint64).reshape(-1, 3)


_TEMPLATES = WordValues(_templated)


@dataclass
class Words:
    """The words of some texts: template values, the offset of each text's words, codes and the vocabulary."""

    values: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: list[str]

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        codes, offsets, vocabulary = split_words(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))
        return cls(_TEMPLATES.of(vocabulary)[codes] if len(codes) else np.zeros((0, 3), np.uint64), offsets, codes, vocabulary)

    def whole(self, size: int) -> np.ndarray:
        """Whether the window that starts at each word ends in the same text."""
        n = max(0, len(self.codes) - size + 1)
        return np.arange(n) + size <= np.repeat(self.offsets[1:], np.diff(self.offsets))[:n]


def _hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the window that starts at each word."""
    odd = np.random.default_rng(5).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
    n = max(0, len(values) - size + 1)
    mixed, hashes = values ^ (values >> np.uint64(31)), np.zeros(n, np.uint64)
    for k in range(size):
        hashes += mixed[k : n + k] * odd[k]
    return hashes


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes and the word each starts at.

    A template window in which more than half of the words are slots says too
    little.  If that is due to numbers and units, its words themselves are
    hashed.  Windows without names are the same in both templates and stand once.
    """
    whole = words.whole(size)
    if not len(whole):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    named, plain, literal = words.values.T
    names, vague = _in_window(named == NAME_SLOT, size) > 0, 2 * _in_window(plain < 4, size) > size
    made = []
    for values, wanted in ((named, whole & (2 * _in_window(named < 4, size) <= size)), (plain, whole & names & ~vague), (literal, whole & vague)):
        at = np.flatnonzero(wanted)
        if len(at):
            made.append((_hashes(values, size)[at], at))
    return tuple(map(np.concatenate, zip(*made))) if made else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _in_window(marked: np.ndarray, size: int) -> np.ndarray:
    """How many words are marked in the window that starts at each word."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[size:] - total[:-size]


@dataclass
class Items:
    """Benchmark items ready for lookup."""

    ids: list[int]
    words: list[list[str]]  # without punctuation
    slots: list[np.ndarray]  # whether each word is a slot
    hashes: np.ndarray  # of windows, ascending
    item: np.ndarray  # index of each window's item
    start: np.ndarray  # its first word in the item
    maybe: np.ndarray  # whether a hash with these low bits exists
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words below a window: whole hashes, ascending, and items

    @classmethod
    def of(cls, rows: list[tuple[int, str]], size: int) -> Items:
        held = Words.of(pa.array([text or "" for _, text in rows], pa.string()))
        hashes, at = windows(held, size)
        offsets, lengths, slot = held.offsets, np.diff(held.offsets), held.values[:, 0] < 4
        item = np.searchsorted(offsets, at, side="right") - 1
        order = np.argsort(hashes, kind="stable")
        maybe = np.zeros(1 << 20, bool)
        maybe[(hashes & np.uint64(2**20 - 1)).astype(np.int64)] = True
        words = [[_bare(held.vocabulary[c]) for c in held.codes[a:b]] for a, b in zip(offsets[:-1], offsets[1:])]
        slots = [slot[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        short = {}
        for n in set(lengths[(lengths > 0) & (lengths < size)].tolist()):
            own = np.flatnonzero(lengths == n)
            whole = _hashes(held.values[:, 2], n)[offsets[own]]
            short[n] = np.sort(whole), own[np.argsort(whole, kind="stable")]
        return cls([i for i, _ in rows], words, slots, hashes[order], item[order], (at - offsets[item])[order], maybe, short)


def _agree(slots: set[tuple[str, str]]) -> bool:
    """Whether each value stands for one other, in both directions."""
    return len({a for a, _ in slots}) == len({b for _, b in slots}) == len(slots)


def _places(start: np.ndarray, at: np.ndarray, size: int, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Item words and their document words at each place that holds the item, then over the whole document.

    Matched windows belong to one place if they are shifted alike, up to a
    quarter of the item for words put in or left out.  The whole document
    counts too, for an item that longer text interrupts.
    """
    shift = at - start
    order = np.argsort(shift, kind="stable")
    start, at, shift, span = start[order], at[order], shift[order], np.arange(size)
    if shift[0] < shift[-1]:
        for middle in np.unique(shift):
            a, b = np.searchsorted(shift, [middle - n_words // 4, middle + n_words // 4 + 1])
            near = a + np.argsort(np.abs(shift[a:b] - middle), kind="stable")
            words, first = np.unique((start[near, None] + span).ravel(), return_index=True)
            yield words, (at[near, None] + span).ravel()[first]
    yield (start[:, None] + span).ravel(), (at[:, None] + span).ravel()


def find_items(texts: pa.Array, items: Items, size: int, least_share: float) -> Iterator[tuple[int, int, float, bool]]:
    """(text, item id, share of the item's words found, whether all slots are unchanged but for capitals).

    Of several places of an item in a text, the one with the largest share counts.
    """
    held = Words.of(texts)
    yield from _short_items(held, items)
    hashes, at = windows(held, size)
    offsets, codes, vocabulary = held.offsets, held.codes, held.vocabulary
    likely = np.flatnonzero(items.maybe[(hashes & np.uint64(2**20 - 1)).astype(np.int64)])
    hashes, at = hashes[likely], at[likely]
    low, high = np.searchsorted(items.hashes, hashes, "left"), np.searchsorted(items.hashes, hashes, "right")
    found: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for k in np.flatnonzero(high > low):
        text = int(np.searchsorted(offsets, at[k], side="right")) - 1
        for w in range(low[k], high[k]):
            found[text, int(items.item[w])].append((int(items.start[w]), int(at[k])))
    for (text, item), matched in found.items():
        words, best = items.words[item], (0.0, False)
        start, place = np.array(matched, np.int64).T
        if _covered(start, size) < least_share * len(words):
            continue
        for i, j in _places(start, place, size, len(words)):
            share = len(np.unique(i)) / len(words)
            if share < least_share or (share, True) <= best:
                continue
            slot = items.slots[item][i]
            slots = {(words[a], _bare(vocabulary[codes[b]])) for a, b in set(zip(i[slot].tolist(), j[slot].tolist()))}
            lower = {(a.lower(), b.lower()) for a, b in slots}
            if _agree(slots) or _agree(lower):
                best = max(best, (share, all(a == b for a, b in lower)))
        if best[0]:
            yield text, items.ids[item], *best


def _short_items(held: Words, items: Items) -> Iterator[tuple[int, int, float, bool]]:
    """Items shorter than a window, word by word; the shortest only where they are the whole text."""
    for n, (hashes, item) in items.short.items():
        at = np.flatnonzero(held.whole(n)) if n >= LEAST_WORDS else held.offsets[:-1][np.diff(held.offsets) == n]
        if not len(at):
            continue
        own = _hashes(held.values[:, 2], n)[at]
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        hit = np.flatnonzero(high > low)
        text = np.searchsorted(held.offsets, at[hit], side="right") - 1
        for t, i in sorted({(int(t), int(i)) for t, k in zip(text, hit) for i in item[low[k] : high[k]]}):
            yield t, items.ids[i], 1.0, True


def _covered(start: np.ndarray, size: int) -> int:
    """Number of words in windows that start at these words."""
    start = np.unique(start)
    return int(np.minimum(np.diff(start), size).sum()) + size


def benchmark_items(text: Column, items, size: int, least_share: float) -> Column:
    """Array of the benchmark items in a text; ``items`` is a broadcast ``Items``."""

    @arrow_udf("array<struct<item_id:long,share:double,unchanged:boolean>>")
    def matches(texts: pa.Array) -> pa.Array:
        made: list[list[dict]] = []
        for part in slices(texts):
            rows: list[list[dict]] = [[] for _ in range(len(part))]
            for text, item, share, unchanged in find_items(part, items.value, size, least_share):
                rows[text].append({"item_id": item, "share": share, "unchanged": unchanged})
            made += rows
        return pa.array(made, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("unchanged", pa.bool_())])))

    return matches.asNondeterministic()(text)


def benchmark_passes(benchmark: DataFrame, size: int, pass_bytes: int = PASS_BYTES) -> Iterator[object]:
    """Broadcast the benchmark in parts of about ``pass_bytes``: one part for usual benchmarks."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        rows = [(r.item_id, r.text) for r in benchmark.where(part == k).select("item_id", "text").collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(Items.of(rows, size))


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_share: float = 0.5) -> DataFrame:
    """doc_id, item_id, share and unchanged for every benchmark item found in a document.

    Null and empty texts match nothing.  Items shorter than ``size`` words are
    found as they stand, but for capitals and punctuation; those of fewer than
    ``LEAST_WORDS`` words only where they are the whole text.
    Repeated documents and items are each reported.
    """
    made = None
    for items in benchmark_passes(benchmark, size):
        found = docs.select("doc_id", F.explode(benchmark_items(F.col("text"), items, size, least_share)).alias("m")).select("doc_id", "m.*")
        made = found if made is None else stored(made.union(found))
    return made


def decontaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_share: float = 0.5) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found."""
    everything = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    for k, items in enumerate(benchmark_passes(benchmark, size)):
        docs = (stored(docs) if k else docs).select(everything.alias("row"), benchmark_items(F.col("text"), items, size, least_share).alias("m"))
        docs = docs.where(F.size("m") == 0).select("row.*")
    return docs
