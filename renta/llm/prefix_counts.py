"""Exact token counts at every prefix of a text.

``prefix_token_counts`` encodes each text once and keeps, for every character
position k, how many tokens the first k characters encode to on their own.
Truncation and budget questions are then array lookups.

The counts come from dynamic programming.  A sequence of BPE tokens is the
encoding of its text exactly when every pair of neighbours encodes to itself,
so the last token of a prefix is the one token that ends there and fits the
last token of what stands before it:

    count(prefix) = count(prefix without its last token) + 1

All distinct pieces of a batch (what the split pattern keeps whole) advance
together, byte by byte.  A text's counts are those of its pieces on top of the
pieces before.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.byte_bpe import SPLIT, by_chunk, load
from renta.llm.words import gather, raw_bytes, slices

PIECES = regex.compile(SPLIT)
#: Contractions that only split off once complete: until then they are an apostrophe and a letter.
LATE_SPLITS = ("'re", "'ve", "'ll")
#: Bits of a hash that tell most strings that are no token.
MAYBE_BITS = 22
#: Bytes below which one after another is faster than all at once.
FEW = 32


class PrefixCounter:
    """Token counts at every prefix, for one vocabulary."""

    def __init__(self, path: str, limit: int = 400_000):
        self.bpe, self.limit = load(path), limit
        self.tokens = {i: t for t, i in self.bpe.ids.items()}
        self.size, self.longest = self.bpe.size, int(self.bpe.size.max())
        #: The longest token that a token ends with, other than itself.
        self.shorter = np.full(len(self.size), -1)
        for token, i in self.bpe.ids.items():
            self.shorter[i] = next((self.bpe.ids[token[k:]] for k in range(1, len(token)) if token[k:] in self.bpe.ids), -1)
        random = np.random.default_rng(3).integers(1, 2**63, 257, dtype=np.uint64)
        self.letter, self.step = random[:256], random[256] | np.uint64(1)
        ids = np.array(list(self.bpe.ids.values()))
        hashes = np.array([self._hash(t) for t in self.bpe.ids], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.hashed = hashes[order], ids[order]
        self.maybe = np.zeros(1 << MAYBE_BITS, bool)
        self.maybe[(hashes >> np.uint64(64 - MAYBE_BITS)).astype(np.int64)] = True
        self.pairs: dict[int, bool] = {}

    def _hash(self, token: bytes) -> int:
        value = 0
        for byte in token:
            value = (value * int(self.step) + int(self.letter[byte])) % 2**64
        return value

    def longest_tokens(self, data: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The longest token that ends at each byte, within its piece."""
        found, at, hashes = np.zeros(len(data), np.int64), np.arange(len(data)), np.zeros(len(data) + 1, np.uint64)
        for length in range(1, self.longest + 1):
            at = at[place[at] >= length - 1]
            if not len(at):
                break
            hashes[at] = now = hashes[at - 1] * self.step + self.letter[data[at]] if length > 1 else self.letter[data[at]]
            likely = np.flatnonzero(self.maybe[(now >> np.uint64(64 - MAYBE_BITS)).astype(np.int64)])
            row = np.minimum(np.searchsorted(self.hashes, now[likely]), len(self.hashes) - 1)
            real = self.hashes[row] == now[likely]
            found[at[likely[real]]] = self.hashed[row[real]]
        return found

    def fit(self, key: int) -> bool:
        """Whether a token stays a token of its own behind the one before; ``key`` holds both."""
        known = self.pairs.get(key)
        if known is None:
            left, right = divmod(key, len(self.size))
            text = (self.tokens[left - 1] if left else b"") + self.tokens[right]
            known = self.pairs[key] = self.bpe.encode_piece(text) == ([left - 1, right] if left else [right])
        return known

    def fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The same for many tokens; at the start of a piece, the one before is -1."""
        keys, row = np.unique((before + 1) * len(self.size) + token, return_inverse=True)
        return np.fromiter(map(self.fit, keys.tolist()), bool, len(keys))[row]

    def of_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Counts at every character of pieces that are split no further, and the offset of each piece's counts."""
        if len(self.pairs) > self.limit:  # only saves work
            self.pairs.clear()
        data, starts = raw_bytes(pieces)
        place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
        longest, last, counts = self.longest_tokens(data, place), np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int32)
        order = np.argsort(place, kind="stable")
        for at in np.split(order, np.cumsum(np.bincount(place))[:-1]) if len(data) else ():
            if len(at) < FEW:  # far into very long pieces
                for i in at.tolist():
                    token = int(longest[i])
                    while True:
                        before = len(data) if self.size[token] > place[i] else i - int(self.size[token])
                        if self.fit((int(last[before]) + 1) * len(self.size) + token):
                            break
                        token = int(self.shorter[token])
                    last[i], counts[i] = token, counts[before] + 1
                continue
            token = longest[at]
            while len(at):
                size = self.size[token]
                before = np.where(size > place[at], len(data), at - size)  # the last entry stands for "nothing before"
                fit = self.fits(last[before], token)
                last[at[fit]], counts[at[fit]] = token[fit], counts[before[fit]] + 1
                at, token = at[~fit], self.shorter[token[~fit]]
        ends = np.ones(len(data), bool)  # of characters
        ends[:-1] = (data[1:] & 0xC0) != 0x80
        return counts[:-1][ends], np.concatenate([[0], np.cumsum(ends)])[starts]

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts at every character of any strings, and the offset of each string's counts."""
        split = [PIECES.findall(text) for text in texts]
        counts, offsets = self._of_split([piece for pieces in split for piece in pieces], np.cumsum([0, *map(len, split)]))
        self._correct_special(texts, counts, offsets)
        return counts, offsets

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words behind a space, as ``of_texts``.  No word starts with white space or holds a special token's string."""
        pieces = PIECES.findall("".join([" " + w for w in words.to_pylist()]))
        stops = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ends = np.searchsorted(stops, np.cumsum(np.asarray(pc.utf8_length(words), dtype=np.int64) + 1)) + 1
        return self._of_split(pieces, np.concatenate([[0], ends]))

    def _of_split(self, pieces: list[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of texts given by their pieces and the offset of each text's pieces."""
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        codes, distinct = np.asarray(coded.indices).astype(np.int64), coded.dictionary
        flat, starts = self.of_pieces(distinct)
        names = distinct.to_pylist()
        for late in LATE_SPLITS:
            if late in names:
                flat[starts[names.index(late)] + 1] = 2
        own, at = gather(flat, starts, codes)
        totals = np.concatenate([[0], np.cumsum(own[at[1:] - 1])])  # no piece is empty
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        base = totals[:-1] - totals[ends[text]]
        counts = own + np.repeat(base, np.diff(at)).astype(np.int32)
        # Cut within white space, a run is one piece; its last character only splits off before more text.
        white, led = np.array([n.isspace() for n in names], bool), np.array([n[0].isspace() for n in names], bool)
        runs = np.flatnonzero(white[codes[:-1]] & led[codes[1:]] & (text[:-1] == text[1:])) if len(codes) else codes
        if len(runs):
            whole = pa.array([names[codes[i]] + names[codes[i + 1]][0] for i in runs]).dictionary_encode()
            of_run, run_ends = self.of_pieces(whole.dictionary)
            counts[at[runs + 1]] = base[runs] + of_run[run_ends[1:] - 1][np.asarray(whole.indices)]
        return counts, at[ends]

    def _correct_special(self, texts: list[str], counts: np.ndarray, offsets: np.ndarray) -> None:
        """Correct the counts of texts that hold a special token's string: it is one token once complete."""
        strings = regex.compile("|".join(map(regex.escape, self.bpe.special)))
        for i, text in enumerate(texts):
            if not any(s in text for s in self.bpe.special):
                continue
            done = base = 0
            own = counts[offsets[i] : offsets[i + 1]]
            for found in [*strings.finditer(text), None]:
                # Up to its last character, the special string is ordinary text.
                stop = found.end() - 1 if found else len(text)
                if stop > done:
                    own[done:stop] = base + self.of_texts([text[done:stop]])[0]
                if found:
                    before = own[found.start() - 1] if found.start() > done else base
                    own[stop] = base = before + 1
                    done = stop + 1


_counter = lru_cache(maxsize=1)(PrefixCounter)


def count_prefixes(texts: pa.Array, path: str) -> pa.ListArray:
    """For each text, the token count of its first 1, 2, ... characters."""
    counter, made = _counter(path), []
    for part in slices(texts):
        counts, at, chunks = by_chunk(part, counter.bpe.special, counter.of_words, counter.of_texts)
        lengths = np.diff(at)
        totals = np.zeros(len(lengths) + 1, np.int64)
        full = lengths > 0
        totals[1:][full] = counts[at[1:][full] - 1]
        np.cumsum(totals, out=totals)
        before = totals[:-1] - np.repeat(totals[chunks[:-1]], np.diff(chunks))
        values = counts + np.repeat(before, lengths).astype(np.int32)
        made.append(pa.ListArray.from_arrays(pa.array(at[chunks], pa.int32()), pa.array(values, pa.int32())))
    return pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int32()))


def prefix_token_counts(text: Column | str, tokenizer: str) -> Column:
    """Column of exact token counts: element k is the count for the first k characters.

    ``tokenizer`` is a byte-level BPE file (tokenizer.json) at a path every
    worker can read.  Null and empty texts give an empty array.
    """

    @arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        return count_prefixes(texts, tokenizer)

    return counts(F.col(text) if isinstance(text, str) else text)


def tokens_in_prefix(counts: Column, chars: Column | int) -> Column:
    """Tokens of the first ``chars`` characters; the whole text if it is shorter."""
    at = F.least(F.lit(chars) if isinstance(chars, int) else chars, F.size(counts))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0).cast("long")


def chars_within_budget(counts: Column, budget: int) -> Column:
    """Length of the longest prefix that encodes to at most ``budget`` tokens."""
    after = F.array_position(F.transform(F.reverse(counts), lambda n: n <= budget), True)
    return F.when(after > 0, F.size(counts) - after + 1).otherwise(0).cast("long")
