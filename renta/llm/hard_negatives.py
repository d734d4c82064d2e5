"""Hard negatives: for an anchor and each of its positives, rows of another label that score almost as high.

The score is the inner product of integer vectors.  All rows are cut into
slabs of bounded size, and each slab is one R-tree: vectors are packed into
full leaves by sorting and tiling one coordinate after another, and every node
keeps the bounding box of what lies below.  A box gives the interval of scores
that any vector in it can reach.  A queue visits the most promising box first
and leaves out boxes whose interval lies outside the wanted scores or strictly
below the k-th best found so far, so results are exact, ties included.
Anchors pass through each slab in blocks, so a task holds one slab and one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renta.llm.tables import stored

#: Rows of a slab, vectors of a leaf, children of a node, and anchors searched together.
SLAB, LEAF, FANOUT, BLOCK = 20_000, 256, 16, 256
NO_ID = np.iinfo(np.int64).max
FOUND = "vec_id long, low long, high long, found_id long, score long"


def packed(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> list[np.ndarray]:
    """``rows`` in an order whose runs of ``LEAF`` lie close together: sorted by the widest coordinate, tiled, and each tile again by the rest."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not coordinates:
        return [rows]
    widest = coordinates[int(np.ptp(vectors[np.ix_(rows, coordinates)], axis=0).argmax())]
    tile = LEAF * -(-leaves // int(np.ceil(leaves ** (1 / len(coordinates)))))
    rows = rows[np.argsort(vectors[rows, widest], kind="stable")]
    rest = [c for c in coordinates if c != widest]
    return [part for start in range(0, len(rows), tile) for part in packed(vectors, rows[start : start + tile], rest)]


class RTree:
    """Vectors in packed leaves, and the bounding boxes of the nodes of each level, leaves first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.concatenate(packed(vectors, np.arange(len(ids)), list(range(vectors.shape[1]))))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        low, high, step = self.vectors, self.vectors, LEAF
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        while not self.boxes or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high, step = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), FANOUT
            self.boxes.append((low, high))

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best rows of each anchor with a score from ``low`` to ``high``: place of the anchor, found id, score.

        Rows of the anchor's own label are wanted, or all others; the anchor itself never is.
        Higher scores come first, then smaller ids.
        """
        best, who = np.full((len(ids), k), -np.inf), np.full((len(ids), k), NO_ID)
        up, down, queue = np.maximum(vectors, 0), np.minimum(vectors, 0), []

        def look(level: int, start: int, stop: int, active: np.ndarray) -> None:
            lows, highs = (side[start:stop].T for side in self.boxes[level])
            most = up[active] @ highs + down[active] @ lows
            least = up[active] @ lows + down[active] @ highs
            fits = (most >= np.maximum(low, best[:, -1])[active, None]) & (least <= high[active, None])
            for node in np.flatnonzero(fits.any(axis=0)):
                own = fits[:, node]
                heapq.heappush(queue, (-most[own, node].max(), level, start + int(node), active[own], most[own, node]))

        look(len(self.boxes) - 1, 0, 1, np.arange(len(ids)))
        while queue:
            _, level, node, active, most = heapq.heappop(queue)
            active = active[most >= best[active, -1]]
            if not len(active):
                continue
            if level:
                look(level - 1, node * FANOUT, (node + 1) * FANOUT, active)
                continue
            leaf = slice(node * LEAF, (node + 1) * LEAF)
            scores = vectors[active] @ self.vectors[leaf].T
            fits = (scores >= np.maximum(low, best[:, -1])[active, None]) & (scores <= high[active, None])
            fits &= ((labels[active, None] == self.labels[leaf]) == same_label) & (ids[active, None] != self.ids[leaf])
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            better = active[np.unique(row)]
            anchor = np.concatenate([np.repeat(better, k), active[row]])
            score = np.concatenate([best[better].ravel(), scores[row, column]])
            found = np.concatenate([who[better].ravel(), self.ids[leaf][column]])
            order = np.lexsort((found, -score, anchor))
            first = np.flatnonzero(np.diff(anchor[order], prepend=-1))
            place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
            order = order[place < k]
            best[better], who[better] = score[order].reshape(-1, k), found[order].reshape(-1, k)
        anchor, place = np.nonzero(who != NO_ID)
        return anchor, who[anchor, place], best[anchor, place]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list; shorter ones end in zeros."""
    lengths = np.asarray(pc.list_value_length(lists), np.int64)
    made = np.zeros((len(lists), width))
    made[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return made


def _search(width: int, k: int, same_label: bool):
    """Per slab its vectors come first, then the anchors; yields what each anchor finds there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, tree, held = None, None, []
        for batch in batches:
            part = np.asarray(batch.column("slab"), np.int64) * 2 + np.asarray(batch.column("search"), np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
                if part[start] // 2 != slab:
                    slab, tree, held = part[start] // 2, None, []
                rows = batch.slice(start, stop - start)
                if part[start] % 2 == 0:
                    held.append((np.asarray(rows.column("vec_id")), np.asarray(rows.column("label")), _matrix(rows.column("vector"), width)))
                    continue
                if tree is None and held:
                    tree, held = RTree(*map(np.concatenate, zip(*held))), []
                for block in (rows.slice(i, BLOCK) for i in range(0, rows.num_rows, BLOCK) if tree):
                    ids, labels, low, high = (np.asarray(block.column(c)) for c in ("vec_id", "label", "low", "high"))
                    anchor, found, score = tree.search(ids, labels, _matrix(block.column("vector"), width), low, high, k, same_label)
                    yield pa.record_batch({"vec_id": pa.array(ids[anchor]), "low": pa.array(low[anchor]), "high": pa.array(high[anchor]),
                                           "found_id": pa.array(found), "score": pa.array(score.astype(np.int64))})

    return run


def _best(rows: DataFrame, anchors: DataFrame, slabs: int, width: int, k: int, same_label: bool) -> DataFrame:
    """The k best rows per anchor and range of scores over all slabs, with their ``rank``."""
    wanted = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"), F.lit(True).alias("search"),
                            "vec_id", "label", "vector", "low", "high")
    none = F.lit(None).cast("long")
    dealt = (rows.select("slab", F.lit(False).alias("search"), "vec_id", "label", "vector", none.alias("low"), none.alias("high"))
             .union(wanted).repartition(slabs, "slab").sortWithinPartitions("slab", "search"))
    order = Window.partitionBy("vec_id", "low", "high").orderBy(F.desc("score"), "found_id")
    found = dealt.mapInArrow(_search(width, k, same_label), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(score: str, percent: int, up: bool) -> Column:
    """``percent`` of a score, rounded up or down to a whole number, in whole numbers throughout."""
    return F.expr(f"({percent} * {score} + pmod(-{percent} * {score}, 100)) div 100" if up else
                  f"({percent} * {score} - pmod({percent} * {score}, 100)) div 100")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: int = 256) -> DataFrame:
    """Hard negatives from ``vectors`` (vec_id, label, embedding) for the rows that ``anchors`` holds for.

    Components count as floor(scale * x).  An anchor's positives are the
    ``positives`` best-scoring other rows of its label.  Returned are, per
    anchor and positive, the ``negatives`` best rows of other labels whose
    score is between ``least`` and ``most`` percent of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Equal scores are ordered by vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null
    or not finite, take no part.  Of rows that repeat a vec_id, the one with
    the smallest label and vector counts.  Shorter vectors count as ending in
    zeros.  Scores are exact below 2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    single = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("v"))
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    width = size["width"] or 0
    dealt = single.select("vec_id", "v.*").repartitionByRange(max(1, -(-size["rows"] // SLAB)), F.get("vector", F.lit(0)), "vec_id")
    rows = stored(dealt.withColumn("slab", F.spark_partition_id()), "slabs")
    slabs = (rows.agg(F.max("slab")).first()[0] or 0) + 1

    chosen = rows.where(anchors)
    everything = chosen.withColumns({"low": F.lit(-(2**62)), "high": F.lit(2**62)})
    good = _best(rows, everything, slabs, width, positives, True).select(
        "vec_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
        _percent("score", least, True).alias("low"), _percent("score", most, False).alias("high"))
    good = stored(good.where("low <= high"), "positives")
    ranges = good.select("vec_id", "low", "high").distinct().join(chosen, "vec_id")
    return good.join(_best(rows, ranges, slabs, width, negatives, False), ["vec_id", "low", "high"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
