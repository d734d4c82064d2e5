"""Exact byte-level BPE for whole columns of texts, at the cost of their distinct words.

The vocabulary's split pattern never joins characters across a space that
stands behind a non-space character, and what stands left of such a space is
split without looking beyond it.  A text's tokens are therefore the tokens of
its chunks (a space and what follows up to the next one), one after another,
and each distinct chunk of a batch is encoded once.  Texts with longer runs of
white space, or with a special token's string, are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from renta.llm.words import gather

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE = "[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200B}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class ByteBpe:
    """The vocabulary of a byte-level BPE tokenizer file (tokenizer.json)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split, model, added = spec.get("pre_tokenizer") or {}, spec["model"], spec.get("added_tokens", [])
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
        by_merge = [model["vocab"][m] for m in merged]
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) \
                or spec.get("normalizer") or model.get("dropout") or by_merge != sorted(by_merge) \
                or any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in added):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = {t["content"]: t["id"] for t in added}
        self.model, self.letters = Tokenizer.from_file(path).model, dict(enumerate(byte_letters()))
        byte = {c: b for b, c in self.letters.items()}
        self.ids = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.special}
        self.size = np.zeros(max(self.ids.values()) + 1, np.int64)
        self.size[list(self.ids.values())] = list(map(len, self.ids))
        self.encoder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=self.ids, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's string becomes that token."""
        return self.encoder.encode_to_numpy(text, allowed_special="all")

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of bytes that are split no further."""
        return [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(self.letters))]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each behind a space, and the offset of each word's ids.  No word is empty or starts with white space."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        joined = " " + pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()
        ids = self.encoder.encode_to_numpy(joined, disallowed_special=())
        ends = np.cumsum(np.asarray(pc.binary_length(words), dtype=np.int64) + 1)
        return ids, np.concatenate([[0], np.searchsorted(np.cumsum(self.size[ids]), ends) + 1])


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer of this Python worker."""
    return ByteBpe(path)


Lists = tuple[np.ndarray, np.ndarray]


def by_chunk(texts: pa.Array, special: dict[str, int], of_words: Callable[[pa.Array], Lists],
             of_texts: Callable[[list[str]], Lists]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the chunks of all texts one after another, the offset of each chunk's values and of each text's chunks.

    ``of_words`` gives the values of words that stand behind a space,
    ``of_texts`` those of any strings; both return them with their offsets.
    """
    whole = pc.match_substring_regex(texts, "|".join([f"{WHITE} ", *map(regex.escape, special)]))
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    codes, words = np.asarray(coded.indices).astype(np.int64), coded.dictionary
    heads = offsets[:-1]  # the first chunk of a text has no space before it; a whole text is its only chunk
    first = pc.if_else(whole, texts, words.take(pa.array(codes[heads])))
    apart = np.asarray(pc.match_substring_regex(words, f"^(?:$|{WHITE})"))
    flat, starts = of_words(words.filter(pa.array(~apart)))
    more, ends = of_texts([" " + w for w in words.filter(pa.array(apart)).to_pylist()] + first.to_pylist())
    row = np.where(apart, np.cumsum(apart) + (~apart).sum(), np.cumsum(~apart)) - 1
    rows = row[codes]
    rows[heads] = len(words) + np.arange(len(texts))
    values, at = gather(np.concatenate([flat, more]), np.concatenate([starts, starts[-1] + ends[1:]]), rows)
    return values, at, offsets


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and the offset of each text's ids (and the end)."""
    bpe = load(path)

    def of_texts(strings: list[str]) -> Lists:
        made = [bpe.encode(s) for s in strings]
        return np.concatenate([np.zeros(0, np.uint32), *made]), np.cumsum([0, *map(len, made)])

    ids, at, chunks = by_chunk(texts, bpe.special, bpe.encode_words, of_texts)
    return ids, at[chunks]
