"""Texts rearranged so that a model learns to fill in their middle.

A text is cut between words at two random places, and its middle part is moved
to the end behind marks.  The cuts are drawn as ranks ("after the 812th word"),
so each needs the offset at which a word of that rank ends.  Those offsets are
nearly straight lines of the rank: ``RankIndex`` keeps a few lines for all
boundaries of a batch and one byte per boundary that corrects them exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.words import raw_bytes, slices, sums

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Boundaries that a line covers at first, and how far it may miss any of them.
SEGMENT, REACH = 4096, 127
PARTS = "n long, form string, prefix_chars long, middle_chars long, output string"
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


class RankIndex:
    """Ascending offsets as straight segments, each within ``REACH`` of its offsets, and stored residuals.

    A segment runs through its first and last offset; one that misses an
    offset by more is halved, and two offsets always lie on their line.
    """

    def __init__(self, offsets: np.ndarray):
        self.residuals = np.zeros(len(offsets), np.int8)
        first = np.arange(0, len(offsets), SEGMENT)
        count, made = np.diff(first, append=len(offsets)), []
        while len(first):
            lines = np.stack([first, offsets[first], offsets[first + count - 1] - offsets[first], np.maximum(count - 1, 1)])
            begins = np.cumsum(count) - count
            rank = np.repeat(first - begins, count) + np.arange(count.sum())
            missed = offsets[rank] - self._on_line(np.repeat(lines, count, axis=1), rank)
            close = np.maximum.reduceat(np.abs(missed), begins) <= REACH
            kept = np.repeat(close, count)
            self.residuals[rank[kept]] = missed[kept]
            made.append(lines[:, close])
            first, count = first[~close], count[~close]
            first, count = np.concatenate([first, first + count // 2]), np.concatenate([count // 2, count - count // 2])
        lines = np.concatenate(made, axis=1) if made else np.zeros((4, 0), np.int64)
        self.lines = lines[:, np.argsort(lines[0])]

    @staticmethod
    def _on_line(lines: np.ndarray, rank: np.ndarray) -> np.ndarray:
        first, offset, rise, run = lines
        return offset + (rank - first) * rise // run

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of the given ranks."""
        segment = np.searchsorted(self.lines[0], ranks, side="right") - 1
        return self._on_line(self.lines[:, segment], ranks) + self.residuals[ranks]


def word_boundaries(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all word boundaries, each text's start included, and the rank at which each text begins (and the end).

    ``data`` holds the UTF-8 bytes of texts that start at ``at``.  White space
    belongs to the word after it; at the end of a text it is a word of its own.
    """
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~_SPACE[data[:-1]] & _SPACE[data[1:]]
    ends[at[1:][np.diff(at) > 0] - 1] = True
    first = np.zeros(len(at), np.int64)
    np.cumsum(sums(ends, at), out=first[1:])
    return np.insert(np.flatnonzero(ends) + 1, first[:-1], at[:-1]), first + np.arange(len(at))


def _rearrange(texts: pa.Array, draws: np.ndarray, percent: int, suffix_first: int) -> pa.StructArray:
    data, at = raw_bytes(texts)
    offsets, first = word_boundaries(data, at)
    n = np.diff(first) - 1
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    before, after = RankIndex(offsets)[(first[:-1, None] + cuts).ravel()].reshape(-1, 2).T
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= np.asarray(pc.match_substring(texts, mark))
    plain = marked | (n == 0) | (draws[:, 2] % 100 >= percent)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
    whole, made = data.tobytes(), []
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for kind, start, a, b, stop in zip(form, at[:-1].tolist(), before.tolist(), after.tolist(), at[1:].tolist()):
        if kind == "plain":
            made.append(whole[start:stop])
        elif kind == "psm":
            made.append(b"".join((p, whole[start:a], s, whole[b:stop], m, whole[a:b])))
        else:
            made.append(b"".join((s, whole[b:stop], p, whole[start:a], m, whole[a:b])))
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(chars[before] - chars[at[:-1]], mask=plain),
         pa.array(chars[after] - chars[before], mask=plain), pa.array(made, pa.binary()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, columns: list[str], seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``row`` (a struct of ``columns``), and the rearranged text of every document.

    ``n`` counts the words of the text.  ``form`` is psm (prefix, suffix,
    middle), spm (suffix, prefix, middle) or plain for a text left as it is:
    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these
    as spm.  Texts that hold one of the marks and texts without a character
    stay plain; a null text is empty.  ``prefix_chars`` and ``middle_chars``
    are null for plain texts.

    All draws come from a hash of ``seed`` and doc_id, so reruns agree and rows
    that repeat a doc_id are cut by the same draws, each in its own text.
    """

    @arrow_udf(PARTS)
    def rearranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
        drawn = np.frombuffer(b"".join(draws.to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
        made, done = [], 0
        for part in slices(texts):
            made.append(_rearrange(part, drawn[done : done + len(part)], percent, suffix_first))
            done += len(part)
        return pa.concat_arrays(made) if made else pa.array([], pa.struct([
            ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draws = F.unhex(F.substring(F.sha2(key, 256), 1, 32))
    made = docs.select(F.struct(*columns).alias("row"), rearranged.asNondeterministic()(F.col("text"), draws).alias("m"))
    return made.select("row", "m.*")


def original(form: Column, output: Column) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
