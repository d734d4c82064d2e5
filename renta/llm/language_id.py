"""Language of texts by character language models with interpolated Kneser-Ney smoothing.

One model per language is trained on labelled documents: counts of four-character
sequences within words, all of them.  A text gets the language whose model
needs the fewest nats per character.  It is rejected when it needs clearly more
than texts of that language do, by the mean and variance of the training text.

The counts stay in a table.  All that a model says of a character depends on
sequences with the same character before it, so the models are cut by that
character into parts of bounded size.  Texts are scored against one part after
another, and what the parts say is added up; usual models are a single part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.tables import stored
from renta.llm.words import WordValues, slices, split_words

ORDER = 4
CHAR_BITS = 16  # four characters in 64 bits; rarer planes of Unicode fold onto the first
#: Sequences held in memory at once, all languages together.
PART_SEQUENCES = 4_000_000


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four-character sequences that end at each letter and at the end of each word, and each word's offset."""
    padded = [f"   {w.lower()} " for w in words]
    lengths = np.fromiter(map(len, padded), np.int64, len(words))
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) & np.uint64(2**CHAR_BITS - 1)
    grams = np.zeros(max(0, len(chars) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        grams = grams << np.uint64(CHAR_BITS) | chars[k : len(chars) - ORDER + 1 + k]
    inside = np.ones(len(chars), bool)
    for back in range(1, ORDER):  # windows that would run into the next word
        inside[np.cumsum(lengths) - back] = False
    return grams[inside[: len(grams)]], np.concatenate([[0], np.cumsum(lengths - ORDER + 1)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, count) of a task's documents."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs, done = batch.column("lang").to_pylist(), 0
        for texts in slices(batch.column("text")):
            codes, offsets, vocabulary = split_words(texts)
            own = np.array(langs[done : done + len(texts)])
            done += len(texts)
            for lang in set(own.tolist()):
                times = np.bincount(codes[np.repeat(own == lang, np.diff(offsets))], minlength=len(vocabulary))
                used = np.flatnonzero(times)
                if not len(used):
                    continue
                grams, at = sequences([vocabulary[i] for i in used])
                before = held.get(lang, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                distinct, where = np.unique(np.concatenate([before[0], grams]), return_inverse=True)
                weights = np.concatenate([before[1], np.repeat(times[used], np.diff(at))])
                held[lang] = distinct, np.bincount(where, weights).astype(np.int64)
    for lang, (grams, counts) in held.items():
        yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams.view(np.int64)), "n": pa.array(counts)})


def _last(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64(2 ** (CHAR_BITS * order) - 1)


@dataclass
class CharModel:
    """Sorted sequences per order with their smoothed probability, and contexts with the weight of the order below."""

    grams: list[np.ndarray]
    chance: list[np.ndarray]
    contexts: list[np.ndarray]
    lower: list[np.ndarray]

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray, letters: tuple[np.ndarray, np.ndarray], discounts: list[float]) -> CharModel:
        """Model of the ascending ``grams``, which hold all sequences with some characters in the last place but one.

        ``letters`` are all single characters with the number of different ones
        before them; ``discounts`` are those of the orders from one up.
        """
        model, levels = cls([], [], [], []), [(grams, counts.astype(float))]
        for order in range(ORDER - 1, 1, -1):  # lower orders count the different characters seen before
            levels.append(np.unique(_last(levels[-1][0], order), return_counts=True))
        for discount, (grams, counts) in zip(discounts, reversed([*levels, letters])):
            contexts, where, followers = np.unique(grams >> np.uint64(CHAR_BITS), return_inverse=True, return_counts=True)
            totals = np.bincount(where, counts, len(contexts))
            lower = discount * followers / totals
            chance = np.maximum(counts - discount, 0) / totals[where] + lower[where] * model.probability(grams)
            for into, values in ((model.grams, grams), (model.chance, chance), (model.contexts, contexts), (model.lower, lower)):
                into.append(values)
        return model

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each sequence's last character after those before, by the orders known so far."""
        result = np.full(len(grams), 2.0**-CHAR_BITS)
        for order in range(len(self.grams)):
            if not len(self.grams[order]):  # a part may hold none of a language
                continue
            own = _last(grams, order + 1)
            at, found = _find(self.grams[order], own)
            above, known = _find(self.contexts[order], own >> np.uint64(CHAR_BITS))
            result = np.where(found, self.chance[order][at], np.where(known, self.lower[order][above], 1.0) * result)
        return result


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


@dataclass
class Languages:
    """What was learned of each language: all sequence counts as a table, and figures bounded by the alphabets."""

    names: list[str]
    counts: DataFrame  # lang, gram, n
    n_counts: int
    letters: dict[str, tuple[np.ndarray, np.ndarray]]
    discounts: dict[str, list[float]]


def train(docs: DataFrame) -> Languages:
    """Learn every value of ``lang`` from the ``text`` of all documents; null texts and languages teach nothing."""
    known = docs.where("text is not null and lang is not null").select("lang", "text")
    level = counts = stored(known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "sequences")
    few = []
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit(2 ** (CHAR_BITS * order) - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        few.append(level.groupBy("lang").agg(F.lit(order).alias("order"), F.count_if(F.col("n") == 1).alias("once"),
                                             F.count_if(F.col("n") == 2).alias("twice"), F.count(F.lit(1)).alias("all")))
    discounts, n_counts = {}, 0
    for r in sorted(reduce(DataFrame.union, few).collect(), key=lambda r: (r.lang, r.order)):
        discounts.setdefault(r.lang, []).append(min(0.9, max(0.1, r.once / (r.once + 2 * r.twice))) if r.once else 0.5)
        n_counts += r["all"] * (r.order == ORDER)
    single = level.toArrow()  # at most 2 ** CHAR_BITS rows per language
    letters = {name: _of_language(single, name) for name in discounts}
    return Languages(list(discounts), counts, n_counts, letters, discounts)


def _of_language(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of a language in ascending order, and their counts."""
    own = rows.filter(pc.equal(rows.column("lang"), name))
    grams, counts = own.column("gram").to_numpy().view(np.uint64), own.column("n").to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


@dataclass
class Part:
    """The models of one part: for each language, the sequences whose last character but one falls to it."""

    number: int
    parts: int
    models: list[CharModel]

    def logs(self, grams: np.ndarray, language: int) -> np.ndarray:
        """Log probability of each sequence's last character; 0 for sequences of other parts."""
        before = _last(grams >> np.uint64(CHAR_BITS), 1).astype(np.int64)
        own, logs = (before + language) % self.parts == self.number, np.zeros(len(grams))
        logs[own] = np.log(self.models[language].probability(grams[own]))
        return logs


def _fit_part(languages: Languages, number: int, parts: int) -> tuple[Part, np.ndarray]:
    """One part, and the number, cost and squared cost of its characters in the training text per language."""
    index = F.array_position(F.array(*map(F.lit, languages.names)), F.col("lang")) - 1
    before = F.shiftrightunsigned("gram", CHAR_BITS).bitwiseAND(F.lit(2**CHAR_BITS - 1))
    rows = languages.counts.where((before + index) % parts == number).toArrow()
    models, costs = [], []
    for name in languages.names:
        grams, counts = _of_language(rows, name)
        model = CharModel.fit(grams, counts, languages.letters[name], languages.discounts[name])
        cost = -np.log(model.chance[-1])
        models.append(model)
        costs.append([counts.sum(), (cost * counts).sum(), (cost**2 * counts).sum()])
    return Part(number, parts, models), np.array(costs)


_SCORES: dict[str, WordValues] = {}


def _word_scores(part: Part):
    """Per word: its letters and sequences, then its log probability in each language."""

    def scores(words: list[str]) -> np.ndarray:
        grams, at = sequences(words)
        distinct, where = np.unique(grams, return_inverse=True)
        logs = [sums_of(part.logs(distinct, k)[where], at) for k in range(len(part.models))]
        letters = np.fromiter((any(map(str.isalpha, w)) for w in words), float, len(words))
        return np.stack([letters, np.diff(at), *logs], axis=1)

    return scores


def sums_of(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _text_scores(text: Column, part) -> Column:
    """Array of a text's words with letters, its sequences, and its log probability in each language by a broadcast ``Part``."""
    name = uuid4().hex

    @arrow_udf("array<double>")
    def scores(texts: pa.Array) -> pa.Array:
        if name not in _SCORES:
            _SCORES.clear()
            _SCORES[name] = WordValues(_word_scores(part.value))
        table, width, made = _SCORES[name], 2 + len(part.value.models), []
        for some in slices(texts):
            codes, offsets, vocabulary = split_words(some)
            values = table.of(vocabulary)[codes] if len(codes) else np.zeros((0, width))
            made.append(np.stack([sums_of(values[:, k], offsets) for k in range(width)], axis=1))
        flat = np.concatenate([np.zeros((0, width)), *made])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * width, pa.int32()), pa.array(flat.ravel()))

    return scores.asNondeterministic()(text)


def identify(docs: DataFrame, languages: Languages, deviations: float = 6.0, part_sequences: int = PART_SEQUENCES) -> DataFrame:
    """``row`` (all columns of the document) and ``m``: ``lang``, ``score``, ``nats`` per character and ``rejected``.

    ``score`` is the probability of the language against the others.  Texts
    without a letter, and null texts, are "und" with score 0 and rejected; so
    are all texts if no language was learned.  Of languages that fit equally
    well the first by name is taken.  Repeated rows get the same result each.
    """
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if not languages.names:
        return scored.select("row", F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("nats"), F.lit(True).alias("rejected")).alias("m"))
    parts, costs = languages.n_counts // part_sequences + 1, 0
    for number in range(parts):
        part, cost = _fit_part(languages, number, parts)
        costs = costs + cost
        own = _text_scores(F.col("row.text"), docs.sparkSession.sparkContext.broadcast(part))
        if number:  # letters and sequences are the same in every part
            own = F.concat(F.slice("s", 1, 2), F.zip_with(F.slice("s", 3, len(languages.names)), F.slice(own, 3, len(languages.names)), lambda a, b: a + b))
            scored = stored(scored, "language-scores")
        scored = scored.select("row", own.alias("s"))
    n, total, squares = costs.T
    mean = total / n
    return scored.select("row", _verdict(languages.names, mean, squares / n - mean**2, deviations).alias("m"))


def _verdict(names: list[str], mean: np.ndarray, variance: np.ndarray, deviations: float) -> Column:
    logs, n = F.slice("s", 3, len(names)), F.greatest(F.get("s", F.lit(1)), F.lit(1.0))
    top = F.array_max(logs)
    best = (F.array_position(logs, top) - 1).cast("int")

    def of_best(values) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), best)

    nats = -top / n
    most = of_best(mean.tolist()) + deviations * F.sqrt(of_best(np.maximum(variance, 0).tolist()) / n)
    score = 1 / F.aggregate(logs, F.lit(0.0), lambda total, log: total + F.exp(log - top))
    real = F.get("s", F.lit(0)) > 0
    return F.struct(F.when(real, of_best(names)).otherwise("und").alias("lang"), F.when(real, score).otherwise(0.0).alias("score"),
                    F.when(real, nats).otherwise(0.0).alias("nats"), (~real | (nats > most)).alias("rejected"))
