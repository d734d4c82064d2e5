"""Personal data in texts: by fixed forms, and by the words that stand around it.

Four kinds have a form of their own: email and ip addresses, card and phone
numbers.  Where people write other identifiers, they introduce them by the same
words ("call me at ..."), so what the forms find teaches such contexts:

* every identifier has up to three lexical patterns, made of the words beside it;
* a pattern is trusted for a kind by the share of its distinct identifiers that
  are of the kind, and an unknown identifier by the patterns it is met in;
* both scores are computed in turn over the graph of patterns and identifiers
  of all documents, and trusted patterns so add identifiers that no form fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.tables import stored
from renta.llm.words import slices
from renta.operators.joins import lookup

KINDS = ("email", "ip", "card", "phone")
#: Digits that a text must have to look like an identifier, and characters on each side read for its context.
LEAST_DIGITS, CONTEXT = 6, 60
#: Rows up to which what contexts told is broadcast.
FEW = 200_000
#: Distinct identifiers a pattern needs, the trust that patterns and identifiers need, and how often both are scored.
SUPPORT, TRUST, ROUNDS = 5, 0.8, 3

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are met from their first one on: no digit may stand before the one just read.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Up to five words in a row with digits and no letters, or one word with a digit or an @.
_NUMBER = r"[^\sA-Za-z0-9@]*+[0-9][^\sA-Za-z@]*+(?!\S)"
LOOKS_LIKE = re.compile(rf"(?<!\S)(?:{_NUMBER}(?: {_NUMBER}){{0,4}}+|[^\s0-9@]*+[0-9@]\S*+)")
EDGES = " .,;:!?()[]{}<>\"'*#$%&|"
FOUND = "array<struct<kind:string,start:int,end:int,instance:string,contexts:array<string>>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address starts where the run of allowed characters before its @ does, but not inside the last one."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start, free = free + len(before.rstrip(LOCAL)), at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all that has the form of a kind, by start, then kind."""
    found = [(start, end, 0) for start, end in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m.group().replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 10 <= len(DIGIT.findall(m.group())) <= 15:
            found.append((*m.span(), 3))
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def _words(text: str) -> list[str]:
    return DIGIT.sub("0", text).lower().split()


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a span: two words before it, one on each side, two after it."""
    before = ["^", "^", *_words(text[max(0, start - CONTEXT) : start])][-2:]
    after = [*_words(text[end : end + CONTEXT]), "$", "$"][:2]
    return [f"{before[0]} {before[1]} _", f"{before[1]} _ {after[0]}", f"_ {after[0]} {after[1]}"]


def find(text: str) -> list[dict]:
    """All spans of a known kind, and (kind null) what else looks like an identifier."""
    known = base_spans(text)
    spans, next_known, reach = [(start, end, kind) for start, end, kind in known], 0, 0
    for m in LOOKS_LIKE.finditer(text):
        start = m.end() - len(m.group().lstrip(EDGES))
        end = start + len(text[start : m.end()].rstrip(EDGES))
        while next_known < len(known) and known[next_known][0] < end:
            reach = max(reach, known[next_known][1])
            next_known += 1
        if reach <= start < end and ("@" in text[start:end] or len(DIGIT.findall(text, start, end)) >= LEAST_DIGITS):
            spans.append((start, end, None))
    return [{"kind": kind, "start": start, "end": end, "instance": text[start:end].lower(), "contexts": contexts(text, start, end)}
            for start, end, kind in spans]


def _found(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()),
                               ("contexts", pa.list_(pa.string()))]))
    return pa.concat_arrays([pa.array([], kind), *(pa.array(map(find, part.to_pylist()), kind) for part in slices(texts))])


def trusted_identifiers(seen: DataFrame) -> DataFrame:
    """instance, kind and trust of the identifiers that contexts tell, from all those ``seen`` (kind, instance, contexts).

    A pattern's trust for a kind is the summed trust of its distinct
    identifiers, 1 for those of the kind's own form, over their number plus
    one.  An unknown identifier is trusted unless all its patterns err.
    """
    edges = stored(seen.select("kind", "instance", F.explode("contexts").alias("pattern")).distinct(), "patterns")
    counts = edges.groupBy("pattern").agg(F.count_distinct("instance").alias("n"), F.count("kind").alias("known"))
    # A pattern without an identifier of a known form, or with few at all, never gains trust.
    usable = counts.where((F.col("n") >= SUPPORT) & (F.col("known") > 0)).select("pattern", "n").checkpoint()
    edges = lookup(edges, usable, ["pattern"], "inner", FEW).checkpoint()
    seeds = edges.where("kind is not null").select("pattern", "n", "kind", F.lit(1.0).alias("trust"))
    unknown = edges.where("kind is null").select("pattern", "n", "instance")
    learned = edges.sparkSession.createDataFrame([], "instance string, kind string, trust double")
    for _ in range(ROUNDS):
        told = unknown.join(learned, "instance").select("pattern", "n", "kind", "trust")
        patterns = (seeds.union(told).groupBy("pattern", "n", "kind").agg(F.sum("trust").alias("sum"))
                    .select("pattern", "kind", (F.col("sum") / (F.col("n") + 1)).alias("trust")).where(F.col("trust") >= TRUST))
        met = lookup(unknown, patterns.groupBy("pattern").agg(F.max_by(F.struct("kind", "trust"), F.struct("trust", "kind")).alias("p")).checkpoint(),
                     ["pattern"], "inner", FEW)
        learned = met.groupBy("instance", "p.kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("p.trust"))))).alias("trust")).checkpoint()
    best = F.max_by(F.struct("kind", "trust"), F.struct("trust", "kind")).alias("b")
    return learned.groupBy("instance").agg(best).select("instance", "b.*").where(F.col("trust") >= TRUST)


def personal_data(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (a struct of ``columns``), ``base`` and ``spans`` of every document.

    Both list struct<kind, start, end> by start, then kind as in ``KINDS``, in
    code points with exclusive ends: ``base`` what has the form of a kind,
    ``spans`` also what its context tells.  Null and empty texts have none.
    Repeated rows are each reported; they don't add to a pattern's trust.
    """
    found = stored(docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*columns).alias("row"),
                               arrow_udf(_found, FOUND).asNondeterministic()(F.col("text")).alias("found")), "identifiers")
    seen = found.select("at", F.explode("found").alias("f")).select("at", "f.*")
    trusted = trusted_identifiers(seen).checkpoint()
    added = lookup(seen.where("kind is null").select("at", "start", "end", "instance"), trusted.select("instance", "kind"), ["instance"], "inner", FEW)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    added = added.groupBy("at").agg(F.collect_list(F.struct("start", order.alias("place"), "kind", "end")).alias("added"))
    placed = F.transform(F.filter("found", lambda f: f["kind"].isNotNull()), lambda f: F.struct(
        f["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), f["kind"]).cast("int").alias("place"), f["kind"].alias("kind"), f["end"].alias("end")))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>"))))
    return lookup(found.select("at", "row", placed.alias("base")), added, ["at"], "left", FEW).select("row", _spans(F.col("base")).alias("base"), _spans(every).alias("spans"))


def _spans(placed: Column) -> Column:
    return F.transform(placed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def spans_text(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
