"""Mixing sources to target weights at exact budgets.

Every document gets a random key from its content.  Within a source the
documents are taken in the order of their keys until the source's budget is
used up, whole passes first; the document at the cut gives only the words that
still fit.  The running totals are distributed: keys fall into ranges, the
totals of the ranges are summed first, and only documents of one range are
sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renta.llm.tables import stored
from renta.operators.joins import lookup

WORD = "[^\\x20\\x09-\\x0D]+"
KEY_BITS = 63


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` per source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size.  No source gets more than ``max_epochs`` times its size;
    what it can't use goes to the others by weight.  That share per unit of
    weight is where the sources filled up first, in the order of size per
    weight, leave a level that all others stay below.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.select("*", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)).alias("weight"))
    full = weighted.select("*", (F.col("source_size") * max_epochs).alias("most")).select("*", (F.col("most") / F.col("weight")).alias("level"))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    earlier, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = full.select("*", ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
                             / F.sum("weight").over(onward)).alias("share"))
    shared = rest.select("*", F.max(F.when(F.col("level") >= F.col("share"), F.col("share"))).over(everything).alias("reached"))
    return shared.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("reached")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 0, range_rows: int = 20_000) -> DataFrame:
    """``row`` (all columns of the document), ``size``, ``source_size``, ``target`` and ``taken`` words per document.

    ``taken`` counts repeats: 0 leaves a document out, twice its size takes it
    twice.  Null and empty texts have size 0 and are never taken.  Documents
    that repeat exactly share a key; either may stand first, with the same
    outcome.  Columns of any name are kept inside ``row``.  Keys are cut into
    ranges of about ``range_rows`` documents, which doesn't change the result.
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    sized = docs.select(everything.alias("row"), F.col("source"), word_count(F.col("text")).alias("size"),
                        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - KEY_BITS).alias("key"))
    return _cut(sized, weights, max_epochs, range_rows)


def _cut(sized: DataFrame, weights: tuple[float, ...], max_epochs: int, range_rows: int) -> DataFrame:
    slim = stored(sized.select("source", "size", "key"), "sizes")
    part = F.shiftright("key", KEY_BITS - (slim.count() // range_rows).bit_length())
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = slim.groupBy("source", part.alias("part")).agg(F.sum("size").alias("range_size")).select(
        "source", "part", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start"))
    known = ranges.alias("r").join(source_targets(slim, weights, max_epochs).alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    known = known.select(F.coalesce(F.concat(F.lit("="), "r.source"), F.lit("")).alias("name"), "part", "range_start", "source_size", "target")
    named = sized.select("*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), part.alias("part"))
    placed = lookup(named, known, ["name", "part"])
    in_range = Window.partitionBy("name", "part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    fits = F.greatest(F.lit(0), F.least("size", budget - passes * F.col("source_size") - start))
    return placed.select("row", "size", "source_size", "target", (passes * F.col("size") + fits).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to and with its n-th word."""
    return F.array_join(F.slice(F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"), F.lit(1), n), "")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row per whole pass, and the start of a document cut by the budget."""
    mixed = mix(docs, weights, max_epochs, seed).where("taken > 0")
    rest = (F.col("taken") % F.col("size")).cast("int")
    copies = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    lengths = F.concat(copies, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    each = mixed.select("row", F.explode(lengths).alias("words"))
    text = F.when(F.col("words") > 0, first_words(F.col("row.text"), F.col("words"))).otherwise(F.col("row.text"))
    length = F.char_length(text)
    changed = {"text": text, "n_chars": F.when(F.col("words") > 0, length).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return each.select(*[(changed[c] if changed.get(c) is not None else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
