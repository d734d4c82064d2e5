"""Token ids of a corpus in searchable binary shards.

Each shard holds the ids of consecutive documents as a wavelet matrix: one
plane of bits per bit of an id, where each plane lists the ids sorted by the
bits above it.  With counts of the set bits kept per block, one file answers
which id stands at a position, how often an id occurs in a range and where,
without being unpacked.  Shards are rows of a Parquet table, so Spark's
committed writes hold for them and any file system Spark can write will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renta.llm.byte_bpe import encode
from renta.llm.words import slices

#: Ids per shard, but for a single longer document.
SHARD_TOKENS = 4_000_000
#: Bytes of a plane between two stored counts.
BLOCK = 64
SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<int>, zeros array<long>, planes array<binary>, ranks array<binary>"


class WaveletMatrix:
    """Bit planes, highest bit first, with the number of zeros in each and the set bits before each block."""

    def __init__(self, length: int, zeros: list[int], planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> bit & 1).astype(bool)
            plane = np.packbits(ones)
            starts = np.arange(0, len(plane), BLOCK)
            within = np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.uint32) if len(plane) else np.zeros(0, np.uint32)
            zeros.append(len(ids) - int(within.sum()))
            planes.append(plane)
            ranks.append((np.cumsum(within) - within).astype(np.uint32))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def ones_before(self, level: int, position: int) -> int:
        """Set bits among the first ``position`` bits of a plane."""
        if position == 0:
            return 0
        plane, whole, rest = self.planes[level], position // 8, position % 8
        block = min(whole // BLOCK, len(self.ranks[level]) - 1)
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK : whole]).sum(dtype=np.int64))
        return count + (int(plane[whole]) >> (8 - rest)).bit_count() if rest else count

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position // 8]) >> (7 - position % 8) & 1
            ones = self.ones_before(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of an id from start:stop lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self.ones_before(level, start), self.ones_before(level, stop)
            one = value >> (len(self.planes) - 1 - level) & 1
            start, stop = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, stop - b)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of an id in start:stop."""
        first, last = self._range(value, start, self.length if stop is None else stop)
        return last - first

    def positions(self, value: int) -> np.ndarray:
        """All positions of an id, ascending."""
        first, last = self._range(value, 0, self.length)
        at = np.arange(first, last)
        for level in reversed(range(len(self.planes))):
            if value >> (len(self.planes) - 1 - level) & 1:
                at = np.flatnonzero(self._bits(level))[at - self.zeros[level]]
            else:
                at = np.flatnonzero(~self._bits(level))[at]
        return at

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length).astype(bool)

    def unpack(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, level in enumerate(reversed(range(len(self.planes)))):
            ones, upper = self._bits(level), np.empty_like(ids)
            upper[~ones] = ids[: self.zeros[level]]
            upper[ones] = ids[self.zeros[level] :] | ids.dtype.type(1 << bit)
            ids = upper
        return ids


def _shards(tokenizer: str, end_id: int, shard_tokens: int):
    def pack(part: int, shard: int, docs: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        made = WaveletMatrix.build(np.concatenate(ids))
        row = {"part": part, "shard": shard, "n_tokens": made.length, "doc_ids": pa.concat_arrays(docs).to_pylist(),
               "lengths": np.concatenate(lengths).tolist(), "zeros": made.zeros, "planes": [p.tobytes() for p in made.planes],
               "ranks": [r.tobytes() for r in made.ranks]}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
            ("ranks", pa.list_(pa.binary()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, waiting = TaskContext.get().partitionId(), 0, 0, ([], [], [])
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                ids, offsets = encode(texts, tokenizer)
                ids = np.insert(ids.astype(np.uint16 if ids.max(initial=end_id) < 2**16 else np.uint32), offsets[1:], end_id)
                if held and held + len(ids) > shard_tokens:
                    yield pack(part, shard, *waiting)
                    shard, held, waiting = shard + 1, 0, ([], [], [])
                for into, what in zip(waiting, (batch.column("doc_id").slice(done, len(texts)), np.diff(offsets) + 1, ids)):
                    into.append(what)
                held, done = held + len(ids), done + len(texts)
        if held:
            yield pack(part, shard, *waiting)

    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text with a byte-level BPE file, append ``end_id`` and write shards in ascending doc_id order.

    Null texts are empty.  Rows with a null or repeated doc_id keep their own
    entry, ordered by their text.  An empty table writes no shards.
    """
    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(_shards(tokenizer, end_id, shard_tokens), SHARD_SCHEMA).write.parquet(path)


def matrix(row: dict) -> WaveletMatrix:
    """The searchable ids of a shard's row."""
    return WaveletMatrix(row["n_tokens"], row["zeros"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [np.frombuffer(r, np.uint32) for r in row["ranks"]])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, lengths = matrix(row).unpack().astype("<u4"), np.array(row["lengths"], np.int64)
            stops = np.cumsum(lengths)
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(stops - lengths, stops)]
            yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + stops - lengths),
                                   "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crcs, pa.int64())})


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and the checksum of its ids, per document of the shards."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    by_part = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row per writing task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_part.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("in_part")).join(
        parts, "part").select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("start"))
    return shards.join(F.broadcast(starts), ["part", "shard"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
