"""Document quality from how a public vocabulary splits the text.

A tokenizer trained on ordinary text needs many tokens for text unlike it.
``measures`` encodes every distinct word once and reports, per document,
characters per token (fertility), the share of byte-fallback tokens and the
entropy of the tokens, beside counts of words, symbols and repetition.
``fit_bands`` finds the usual range of each measure per language (per script
where no language is given) and length over all documents, from wider groups
where these are small, and ``judge`` rejects documents outside the bands.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.tables import stored
from renta.llm.words import WordLists, raw_bytes, slices, split_words, sums
from renta.operators.joins import lookup

WINDOW = 8
#: Scripts told apart by the first byte of a letter's UTF-8 form.
SCRIPTS = {"Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "Greek": [0xCE, 0xCF],
           "Cyrillic": [*range(0xD0, 0xD4)], "Hebrew": [0xD6, 0xD7], "Arabic": [*range(0xD8, 0xDC)],
           "Brahmic": [0xE0], "Han": [*range(0xE3, 0xEA)], "Hangul": [*range(0xEA, 0xEE)]}
FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "n_tokens": pa.int64(), "chars_per_token": pa.float64(),
          "byte_share": pa.float64(), "token_entropy": pa.float64(), "script": pa.string()}
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
          "chars_per_token double, byte_share double, token_entropy double, script string")


def _table(*chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b"".join(chars))] = True
    return table


SPACE, SYMBOL = _table(b" \t\n\v\f\r"), _table(b"#*$%&|<>")
#: One byte per character that is not white space: continuation bytes don't count.
WORD_CHAR = ~SPACE & ~((np.arange(256) & 0xC0) == 0x80)


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordLists(lambda words: model.encode(words, num_threads=1)), is_byte


def repeated_words(codes: np.ndarray, offsets: np.ndarray, n_codes: int, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``window`` words found twice or more in that text."""
    n = len(codes)
    if n < window:
        return np.zeros(len(offsets) - 1, np.int64)
    random = np.random.default_rng(7).integers(1, 2**63, (2, max(n_codes, window, len(offsets))), dtype=np.uint64)
    code, odd = random[0][codes], random[1] | np.uint64(1)
    key = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        key += (code[k : n - window + 1 + k] ^ (code[k : n - window + 1 + k] >> np.uint64(29))) * odd[k]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(key)]
    inside = np.flatnonzero(np.arange(len(key)) + window <= offsets[text + 1])
    key = key[inside] ^ (random[1][text[inside]] * np.uint64(3))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, inside[twice], 1)
    np.add.at(change, inside[twice] + window, -1)
    return sums(np.cumsum(change[:-1]) > 0, offsets)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    counts = np.diff(np.asarray(lists.offsets, dtype=np.int64))
    real = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0
    coded = lines.dictionary_encode()
    text = np.repeat(np.arange(len(texts)), counts)[real]
    key = text * max(1, len(coded.dictionary)) + np.asarray(coded.indices)[real]
    distinct = np.unique(key) // max(1, len(coded.dictionary))
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Entropy of each text's tokens in nats; 0 without tokens."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    key = np.sort(text << 32 | ids)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    count = np.diff(first, append=len(key)).astype(float)
    weighted = np.bincount(key[first] >> 32, count * np.log(count), minlength=len(offsets) - 1)
    n = np.maximum(np.diff(offsets), 1)
    return np.log(n) - weighted / n


def measure_texts(texts: pa.Array, vocabulary: str) -> pa.StructArray:
    table, is_byte = _vocabulary(vocabulary)
    made = []
    for part in slices(texts):
        table.trim()
        data, at = raw_bytes(part)
        codes, words, distinct = split_words(part)
        ids, ends = table.gather(table.index(distinct)[codes])
        tokens = ends[words]
        n_tokens, chars = np.diff(tokens), sums(WORD_CHAR[data], at)
        by_script = np.stack([sums(_table(bytes(leads))[data], at) for leads in SCRIPTS.values()])
        script = np.where(by_script.sum(0) > 0, np.array(list(SCRIPTS))[by_script.argmax(0)], "none")
        each = np.maximum(n_tokens, 1)
        values = [np.diff(words), chars, sums(SYMBOL[data], at), duplicate_lines(part),
                  repeated_words(codes, words, len(distinct)), n_tokens, chars / each,
                  sums(is_byte[ids], tokens) / each, entropy(ids.astype(np.int64), tokens), script]
        made.append(pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, FIELDS.values())], list(FIELDS)))
    return pa.concat_arrays(made) if made else pa.array([], pa.struct(list(FIELDS.items())))


def measures(text: Column | str, vocabulary: str | None = None) -> Column:
    """Struct of all measures of a text; null and empty texts measure 0, with script "none".

    ``vocabulary`` is a sentencepiece model with byte fallback, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @arrow_udf(SCHEMA)
    def measured(texts: pa.Array) -> pa.Array:
        return measure_texts(texts, path)

    return measured.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def base_failed(m: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


#: Each measure of a band, and the least spread it is given.
BANDED = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.05}


#: What a document is compared by: language (else script), doubling of length, and script.
CELL = ["band_group", "band_length", "band_script"]


def _cell(lang: Column, m: Column) -> list[Column]:
    return [F.coalesce(lang, F.concat(F.lit("script:"), m["script"])).alias("band_group"),
            F.floor(F.log2(F.greatest(m["n_tokens"], F.lit(1)))).alias("band_length"), m["script"].alias("band_script")]


def _level(level: int, group: Column, length: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), group.alias("of"), length.cast("long").alias("length"))


def _levels(reach: int) -> Column:
    """The groups of documents that a cell belongs to, closest first; ``reach`` is to how many lengths on each side it adds."""
    group, length, script, every = F.col("band_group"), F.col("band_length"), F.col("band_script"), F.lit(-9)
    return F.explode(F.array(_level(0, group, length), *[_level(1, group, length + k) for k in range(-reach, reach + 1)],
                             _level(2, group, every), _level(3, script, every), _level(4, F.lit(""), every))).alias("level")


def fit_bands(measured: DataFrame, lang: str = "lang", width: float = 6.0, min_rows: int = 50) -> DataFrame:
    """Usual range of each measure per cell: the median plus and minus ``width`` robust standard deviations.

    ``measured`` holds the measures in a struct column ``m``.  Documents that
    fail the base rules do not shape the bands.  A cell of fewer than
    ``min_rows`` documents takes the band of its language and neighbouring
    lengths, else of its language, its script, or the whole table, whichever
    first has as many; the whole table serves however small it is.
    """
    quantiles = [F.percentile_approx(F.col(f"m.{name}"), F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)]), 1000).alias(name)
                 for name in BANDED]
    cells = measured.where(~base_failed(F.col("m"))).select("m", *_cell(F.col(lang), F.col("m")))
    grouped = cells.select("m", "band_length", _levels(1)).groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("band_length", 0.5).alias("usual_length"), *quantiles)
    spread = {name: F.greatest((F.get(name, 2) - F.get(name, 0)) / 1.349, F.lit(least)) for name, least in BANDED.items()}
    bands = grouped.where((F.col("rows") >= min_rows) | (F.col("level.level") == 4)).select(
        "level", F.struct("usual_length", *[c for name, s in spread.items() for c in (
            F.get(name, 1).alias(name), (width * s).alias(f"{name}_width"))]).alias("band"))
    wanted = cells.select(*CELL).distinct().select(*CELL, _levels(0))
    flat = ["level.level", "level.of", "level.length"]
    found = lookup(wanted.select(*CELL, *flat), bands.select(*flat, "band").checkpoint(), ["level", "of", "length"], "inner")
    return found.groupBy(*CELL).agg(F.min_by("band", "level").alias("band"))


def judge(measured: DataFrame, bands: DataFrame, lang: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``measured``: kept documents pass the base rules and lie in their bands.

    A band from other lengths is widened.  Measures of half the text vary by
    the root of two more, and twice the text has at most one bit more of entropy.
    """
    keyed = measured.select("*", *_cell(F.col(lang), F.col("m")))
    longer = F.col("band_length") - F.col("band.usual_length")
    wider, none = F.pow(F.lit(2.0), F.greatest(-longer, F.lit(0)) / 2), F.lit(0)
    inside = F.lit(True)
    for name in BANDED:
        usual, width = F.col(f"band.{name}"), F.col(f"band.{name}_width") * wider
        less, more = (F.least(longer, none), F.greatest(longer, none)) if name == "token_entropy" else (none, none)
        inside = inside & F.col(f"m.{name}").between(usual - width + less, usual + width + more)
    failed = base_failed(F.col("m"))
    return lookup(keyed, bands, CELL).select(
        *measured.columns, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"))


def judged_documents(docs: DataFrame, columns: list[str], vocabulary: str | None = None) -> DataFrame:
    """``row`` (a struct of ``columns``), measures ``m``, ``base_failed`` and ``kept`` for every document.

    Texts are measured once; the measures are stored in the shared folder
    between fitting the bands and applying them.  Repeated documents are
    judged alike, an empty table gives an empty result, and documents without
    text fail the base rules.
    """
    measured = stored(docs.select(F.struct(*columns).alias("row"), F.col("lang").alias("band_lang"), measures("text", vocabulary).alias("m")))
    return judge(measured, fit_bands(measured, "band_lang"), "band_lang").drop("band_lang")
