"""From raw documents to training tokens, in stages.

Each stage takes the documents that the one before kept, written as Parquet in
between, and decides on them by itself: low quality goes, one document of each
group of near duplicates stays, documents holding benchmark items go, the
sources are mixed to their weights, and the mix is written as token shards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renta.llm.contamination import decontaminated
from renta.llm.mixing import mixed_documents
from renta.llm.near_duplicates import near_duplicates
from renta.llm.quality import judged_documents
from renta.llm.tables import scratch_path, stored
from renta.llm.token_files import read_token_index, write_token_shards
from renta.operators.joins import lookup


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the bands of their language."""
    return judged_documents(docs, docs.columns).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and of its texts that with the smallest hash.

    Each row is judged by its own text, so rows that share an id but not their
    texts may all stay; rows that repeat both stay once.  Rows without an id
    and texts without words are no duplicates of others.
    """
    row = ["doc_id", "text_hash"]
    near = near_duplicates(docs).where(F.col("doc_id").isNotNull()).groupBy(*row, "n_shingles", "class_key").count().checkpoint()
    grouped = near.where("n_shingles > 0")
    best = grouped.groupBy("class_key").agg(F.min(F.struct(*row)).alias("best"), F.count(F.lit(1)).alias("texts")).where("texts > 1").checkpoint()
    gone = lookup(grouped, best, ["class_key"], "inner").where(F.struct(*row) != F.col("best")).select(*row)
    # Usually few rows are repeated as a whole; only these are compared with each other.
    repeated = near.where("count > 1").select(*row).join(gone, row, "left_anti").checkpoint()
    hashed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    single = lookup(hashed, gone.union(repeated).checkpoint(), row, "left_anti")
    once = lookup(hashed, repeated, row, "left_semi").dropDuplicates(row)
    return single.unionByName(once).select("row.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, repeated and cut as the budgets ask."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards of the mix, listed by document."""
    path = scratch_path(spark, "tokens")
    write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_index(spark, path)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
