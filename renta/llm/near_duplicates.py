"""Near-duplicate documents by Jaccard similarity of their word n-grams.

The join is exact.  Each document's distinct n-grams are put into one global
order, rarest first.  Two sets that reach the threshold must share at least k
n-grams within their first (n - needed overlap + k) ones, so only documents
that do are compared.  A document whose first n-grams are common elsewhere, and
so would meet many candidates, gets a longer prefix and must share more of it.

* Two sets whose first shared n-gram stands too late to leave enough for the
  threshold are not compared.
* Equal sets are joined by a hash of the set, not compared.
* How common an n-gram is comes from a table of counters of fixed size over all
  documents; it only shapes the order, never the result.
* Documents around one original are first compared with the most central
  document that they share an n-gram with, their hub.  What most of them differ
  by from the hub is set aside.  Two of them that have few other changes are
  similar for certain; all others only if they share some of these changes, by
  which they meet.
* All other pairs that share an n-gram are enumerated where they are still in
  different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from renta.llm.components import connected_components
from renta.llm.tables import stored
from renta.llm.words import WordValues, slices, split_words
from renta.operators.joins import lookup

#: Counters for how common n-grams are, as a power of two; and the blocks they are added up in.
SLOT_BITS, BLOCKS = 22, 64
#: Expected candidates of a prefix beyond which one, two and three more n-grams must be shared.
COSTS = (64, 512, 4096)
#: Sets sharing one n-gram from which each gets a hub, even one that it cannot link to.
POPULAR = 32
#: Percent of similarity from which a document is described by its differences from its hub.
NEAR = 50


def _hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


_HASHES = WordValues(_hash_words)


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text (lower-cased A-Z).

    A text with fewer than ``size`` words has one n-gram of all its words; a
    text without words has none.
    """
    odd = np.random.default_rng(11).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
    for part in slices(texts):
        codes, offsets, vocabulary = split_words(pc.ascii_lower(part))
        hashes = _HASHES.of(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64)
        grams = np.zeros(len(hashes), np.uint64)
        for k in range(size):  # windows that leave their text are not used below
            grams[: len(hashes) - k] += (hashes[k:] ^ (hashes[k:] >> np.uint64(31))) * odd[k]
        grams ^= grams >> np.uint64(32)
        grams *= odd[0]
        grams ^= grams >> np.uint64(29)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            if 0 < stop - start < size:
                yield np.array([xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes())], np.uint64)
            else:
                yield np.unique(grams[start : max(start, stop - size + 1)])


def _key(grams: np.ndarray) -> int:
    """A signed 64-bit key of a set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _profile(size: int):
    """Per document its set's key and size; per task the counts of its n-grams by counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            sets = list(ngram_sets(batch.column("text"), size))
            for first in range(0, len(sets), 2000):
                grams = np.concatenate(sets[first : first + 2000])
                counts += np.bincount((grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                   "n": pa.array([len(s) for s in sets], pa.int64()),
                                   "set": pa.array([_key(s) for s in sets], pa.int64()),
                                   "block": pa.nulls(len(sets), pa.int32()), "counts": pa.nulls(len(sets), pa.binary())})
        small = np.minimum(counts, 255).astype(np.uint8).reshape(BLOCKS, -1)
        if counts.any():
            yield pa.record_batch({"doc_id": pa.nulls(BLOCKS, pa.int64()), "text_hash": pa.nulls(BLOCKS, pa.int64()), "n": pa.nulls(BLOCKS, pa.int64()),
                                   "set": pa.nulls(BLOCKS, pa.int64()), "block": pa.array(range(BLOCKS), pa.int32()),
                                   "counts": pa.array([b.tobytes() for b in small], pa.binary())})

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            totals[block] = totals.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.uint64)
    if totals:  # as powers of two, in one byte each
        yield pa.record_batch({"block": pa.array(list(totals), pa.int32()),
                               "levels": pa.array([np.log2(c + 1.0).astype(np.uint8).tobytes() for c in totals.values()], pa.binary())})


def _prefixes(size: int, percent: int, levels):
    """(gram, set, n, needed, place) for the n-grams at the front of each distinct set of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(levels.value, np.uint8)
        usual = int(np.median(level)) + 1
        for batch in batches:
            seen: set[int] = set()
            grams_out, rows = [], []
            for grams in ngram_sets(batch.column("text"), size):
                n = len(grams)
                if not n or (key := _key(grams)) in seen:
                    continue
                seen.add(key)
                own = level[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64)
                order = np.sort(own << np.uint64(58) | grams & np.uint64(2**58 - 1))
                overlap = -(-percent * n // 100)
                base = n - overlap + 1
                front = (order[:base] >> np.uint64(58)).astype(np.int64)
                cost = np.exp2(front[front > usual]).sum()
                needed = min(overlap, 1 + sum(cost > c for c in COSTS))
                grams_out.append(order[: base + needed - 1])
                rows.append((key, n, needed, len(grams_out[-1])))
            if rows:
                key, n, needed, length = (np.array(c) for c in zip(*rows))
                yield pa.record_batch({"gram": _signed(np.concatenate(grams_out)), "set": pa.array(np.repeat(key, length)),
                                       "n": pa.array(np.repeat(n, length)), "needed": pa.array(np.repeat(needed, length)),
                                       "place": pa.array(np.concatenate([np.arange(k) for k in length]))})

    return run


def _compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) of set keys with their n-grams ``x`` and ``y`` from the whole texts, and how many they share."""

    @arrow_udf("struct<set:long,grams:array<long>>")
    def grams(texts: pa.Array) -> pa.Array:
        made = list(ngram_sets(texts, size))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, made)]), pa.int32()),
                                         _signed(np.concatenate([np.zeros(0, np.uint64), *made])))
        return pa.StructArray.from_arrays([pa.array([_key(s) for s in made], pa.int64()), lists], ["set", "grams"])

    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = sets.join(ends, "set", "left_semi").select("doc_id").distinct().checkpoint()
    texts = lookup(docs.where(F.col("doc_id").isNotNull()), wanted, ["doc_id"], "left_semi")
    made = texts.select(grams.asNondeterministic()(F.col("text")).alias("g")).select("g.set", "g.grams").dropDuplicates(["set"])
    made = stored(made, "sets")
    return (pairs.join(made.select(F.col("set").alias("a"), F.col("grams").alias("x")), "a")
            .join(made.select(F.col("set").alias("b"), F.col("grams").alias("y")), "b")
            .withColumn("shared", F.size(F.array_intersect("x", "y"))))


def _similar(percent: int) -> str:
    return f"100 * shared >= {int(percent)} * (size(x) + size(y) - shared)"


def _around_hubs(near: DataFrame, percent: int) -> DataFrame:
    """Per set near a hub: its differences ``apart`` from what most sets there look like, and their ``excess``.

    ``near`` has what each set ``added`` to its hub and is ``lacking``.  The
    differences of more than half of the sets count as usual, so each set is
    left with its own changes.  They are in one order for all sets of a hub,
    rarest kinds first.  Two sets whose excesses add up to 0 or less are
    similar whatever they share; ``least`` is the smallest excess and
    ``centre`` the set that has it.
    """
    members = near.groupBy("hub").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    grouped = lookup(near, members, ["hub"], "inner")
    usual = (grouped.select("hub", "members", F.explode(F.concat("added", "lacking")).alias("d")).groupBy("hub", "members", "d").count()
             .where("2 * count > members").groupBy("hub").agg(F.collect_list("d").alias("usual"))).checkpoint()
    own = lookup(grouped, usual, ["hub"]).withColumn("usual", F.coalesce("usual", F.array().cast("array<long>"))).selectExpr(
        "hub", "set", "n", "concat(sort_array(array_except(added, usual)), sort_array(array_except(lacking, usual)), "
        "sort_array(array_except(usual, concat(added, lacking)))) as apart").withColumn(
        "excess", F.expr(f"{100 + int(percent)} * size(apart) - {100 - int(percent)} * n"))
    own = stored(own, "changes")
    centre = own.groupBy("hub").agg(F.min(F.struct("excess", "set")).alias("c")).selectExpr("hub", "c.excess as least", "c.set as centre").checkpoint()
    return lookup(own, centre, ["hub"], "inner")


def _by_differences(around: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) around one hub that may link and are in different ``parts``.

    Two sets differ by all their differences but those they share, so a link
    needs enough shared ones; the first of these cannot stand late in either list.
    """
    twice = 2 * (100 + int(percent))
    listed = around.join(parts.withColumnRenamed("id", "set"), "set", "left").selectExpr(
        "hub", "set", "excess", "least", "coalesce(component, set) as part", "size(apart) as d", "posexplode(apart) as (place, difference)")
    met = listed.where(f"{twice} * (d - place) >= excess + least").selectExpr(
        "*", "min(part) over (partition by hub, difference) != max(part) over (partition by hub, difference) as open").where("open")
    met = stored(met.select("hub", "difference", "set", "part", "excess", F.expr("d - place").alias("rest")), "differences")
    other = met.selectExpr("hub", "difference", "set as other", "part as other_part", "excess as other_excess", "rest as other_rest")
    return met.join(other, ["hub", "difference"]).where("set < other and part != other_part").where(
        f"{twice} * least(rest, other_rest) >= excess + other_excess").selectExpr("set as a", "other as b").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (distinct n-grams) and component_id (smallest doc_id reachable by links) per document.

    Documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` / 100 or more.  Null and empty texts have no
    n-grams and link with nothing.  A null doc_id keeps its row, with a null
    component.  Rows that repeat a doc_id are compared each by its own text:
    ``text_hash`` (xxhash64) tells them apart, and ``class_key`` is one for all
    texts that are reachable by links.  Other columns are ignored.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    profile = stored(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_profile(size), "doc_id long, text_hash long, n long, set long, block int, counts binary"), "profile")
    sized = profile.where(F.col("block").isNull()).select("doc_id", "text_hash", "n", "set")
    sets = sized.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    blocks = (profile.where(F.col("block").isNotNull()).select("block", "counts").repartition(BLOCKS, "block")
              .mapInArrow(_add_up, "block int, levels binary").collect())  # BLOCKS rows of fixed size
    levels = spark.sparkContext.broadcast(b"".join(bytes(r.levels) for r in sorted(blocks)) or bytes(1 << SLOT_BITS))

    front = docs.mapInArrow(_prefixes(size, percent, levels), "gram long, set long, n long, needed long, place long")
    met = (front.repartition("gram").dropDuplicates(["gram", "set"])
           .selectExpr("*", "count(1) over (partition by gram) as met").where("met > 1"))
    # What stands before a set's first shared n-gram is in no other set.  The original of a group of copies
    # shares all of its first n-grams; the more a copy was changed, the fewer.
    shared = stored(met.selectExpr(
        "gram", "set", "n", "needed", "met", "n - min(place) over (partition by set) as most",
        f"count(1) over (partition by set) / (n - ceil({int(percent)} * n / 100) + needed) as central"), "shared")
    hubs = shared.selectExpr("set", "n", "needed", "most", "met", "max(struct(central, set, n, needed, most)) over (partition by gram) as hub")

    # Within the prefixes, `count` n-grams are shared; all others stand behind the prefix of one of the two.
    enough = f"count >= least_shared and {100 + int(percent)} * (count + behind) >= {int(percent)} * both"
    reach = (f"greatest(ceil({int(percent)} * n / 100) - needed, ceil({int(percent)} * other_n / 100) - other_needed) as behind",
             "least(needed, other_needed) as least_shared", "n + other_n as both")
    fits = f"{100 + int(percent)} * least(most, other_most) >= {int(percent)} * (n + other_n)"
    starred = (hubs.where("set != hub.set")
               .selectExpr("set", "hub.set as other", "n", "hub.n as other_n", "most", "hub.most as other_most", "needed", "hub.needed as other_needed", "met")
               .selectExpr("set", "other", "met", f"{fits} as fits", *reach).groupBy("set", "other", "behind", "least_shared", "both")
               .agg(F.count(F.lit(1)).alias("count"), F.max("met").alias("met"), F.max("fits").alias("fits")).where(f"met >= {POPULAR} or (fits and {enough})")
               .groupBy("set").agg(F.max_by("other", F.struct("count", "other")).alias("hub")).selectExpr("set as a", "hub as b").checkpoint())
    # Bitwise complements tell what a set lacks from what it adds.
    close = f"100 * shared >= {NEAR} * (size(x) + size(y) - shared)"
    stars = stored(_compared(starred, docs, sets, size).selectExpr(
        "a as set", "b as hub", "size(x) as n", f"{_similar(percent)} as linked", f"if({close}, array_except(x, y), null) as added",
        f"if({close}, transform(array_except(y, x), g -> ~g), null) as lacking"), "stars")
    near = stars.where("added is not null")
    around = _around_hubs(near, percent)
    sure = around.where("set != centre and excess + least <= 0").selectExpr("set as a", "centre as b")
    first = stars.where("linked").selectExpr("set as a", "hub as b").union(sure).checkpoint()
    parts = connected_components(first)
    alike = _by_differences(around, parts, percent)

    labelled = shared.join(parts.withColumnRenamed("id", "set"), "set", "left").join(near.select("set", "hub"), "set", "left").selectExpr(
        "gram", "set", "n", "needed", "most", "hub", "coalesce(component, set) as part").withColumns(
        {"low": F.expr("min(part) over (partition by gram)"), "high": F.expr("max(part) over (partition by gram)"),
         "one": F.expr("count(hub) over (partition by gram) = count(1) over (partition by gram) "
                       "and min(hub) over (partition by gram) = max(hub) over (partition by gram)")})
    apart = stored(labelled.where("low != high and not one").drop("low", "high", "one"), "apart")
    other = apart.selectExpr("gram", "set as other", "n as other_n", "most as other_most", "needed as other_needed", "hub as other_hub", "part as other_part")
    # Sets with one hub have met by their differences, and each has met its hub.
    unmet = "part != other_part and coalesce(hub != other_hub, true) and coalesce(hub != other, true) and coalesce(other_hub != set, true)"
    crossed = (apart.join(other, "gram").where("set < other").where(unmet).where(fits)
               .selectExpr("set as a", "other as b", *reach)
               .groupBy("a", "b", "behind", "least_shared", "both").count().where(enough).select("a", "b"))
    links = first.union(_compared(crossed.union(alike).distinct().checkpoint(), docs, sets, size).where(_similar(percent)).select("a", "b"))

    members = sets.join(connected_components(links).withColumnRenamed("id", "set"), "set", "left")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    classes = (members.where("component is not null or copies > 1").join(smallest, "component", "left")
               .selectExpr("set", "coalesce(least_id, doc_id) as class_id", "component"))
    return lookup(sized, classes, ["set"]).select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.coalesce("class_id", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"), "text_hash", F.coalesce("component", "set").alias("class_key"))
