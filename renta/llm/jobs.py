"""Jobs over a folder of Parquet tables: documents, pages, labels and benchmark.

Each job takes the session and the folder, works on the whole table and
returns one row per document or page (or per benchmark item found).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renta.llm.contamination import contaminated
from renta.llm.fill_in_middle import fill_in_middle, original
from renta.llm.host_reputation import host_reputation, judge_urls, url_host, url_path
from renta.llm.language_id import identify, train
from renta.llm.mixing import mix
from renta.llm.near_duplicates import near_duplicates
from renta.llm.page_text import main_texts
from renta.llm.personal_data import KINDS, personal_data, spans_text
from renta.llm.prefix_counts import chars_within_budget, prefix_token_counts, tokens_in_prefix
from renta.llm.quality import judged_documents
from renta.llm.tables import scratch_path
from renta.llm.token_files import read_token_index, write_token_shards

#: Hosts with their subdomains, and the start of the path, that are always allowed or blocked.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    judged = judged_documents(_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", *[f"m.{c}" for c in ("n_tokens", "chars_per_token", "byte_share", "token_entropy", "script")])


def token_counts(spark: SparkSession, folder: str, budget: int = 512) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds a token budget, and the length of its longest start within the budget."""
    counted = _table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                                        F.coalesce(prefix_token_counts("text", _byte_bpe()), F.array().cast("array<int>")).alias("counts"))
    chars = F.size("counts")
    n_tokens = tokens_in_prefix(F.col("counts"), chars)
    fitting = F.when(n_tokens > budget, chars_within_budget(F.col("counts"), budget)).otherwise(chars).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > budget).alias("over_limit"), fitting.alias("chars_in_budget"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under links of 85 % shared four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), size=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(_table(spark, folder, "pages")).select("*", F.char_length("text").cast("long").alias("n_chars"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and list what the shards hold."""
    path = scratch_path(spark, "tokens")
    write_token_shards(_table(spark, folder, "documents"), path, _byte_bpe())
    return read_token_index(spark, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page's url.

    A page shows the document whose id its path holds, so that document's
    labels are the page's outcome: good if of high quality and not toxic.
    """
    pages = _table(spark, folder, "pages")
    shown = pages.select(url_host(F.col("url")).alias("host"), F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
                         .try_cast("long").alias("doc_id")).where("doc_id is not null")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    outcomes = shown.join(_table(spark, folder, "labels"), "doc_id").select("host", good.alias("good"))
    return judge_urls(pages, host_reputation(outcomes), URL_RULES).select("row.page_id", "host", "path", "rule", "verdict", "good_share")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mix(_table(spark, folder, "documents")).select("row.doc_id", "size", "source_size", "target", "taken", "row.source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by a hash of their id, teaches nothing."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(fold == 1, F.lit(False)).alias("held_out"))
    judged = identify(docs.select("doc_id", "held_out", "text"), train(docs.where(~F.col("held_out"))))
    return judged.select("row.doc_id", "row.held_out", F.col("m.lang").alias("lang_pred"), "m.score", "m.nats", "m.rejected")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of each kind's own form, a digest of these spans, and all spans."""
    found = personal_data(_table(spark, folder, "documents"), ["doc_id"])
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the new text and of the text restored from it."""
    made = fill_in_middle(_table(spark, folder, "documents"), ["doc_id"])
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
