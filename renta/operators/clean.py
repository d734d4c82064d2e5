"""Header mapping, parsing and content-based column pruning of incoming lines.

A load discards, per file (or per block of consecutive lines), the contract
columns that hold no usable value: entirely empty ones, and amounts that are
only zero, empty or unparseable.  Pruned columns read as null on every line of
their file, which also disables their rules.  The decision is one grouped
aggregate with map-side partial aggregation, so a very large file costs no
more than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renta import contract as C
from renta.functions.parsing import blank_sql, nonzero_sql, parse_amount, parse_key, q
from renta.operators.joins import lookup
from renta.operators.keys import dense_ids

ALL_NULL = "all_null"
ALL_ZERO = "all_zero"


def conform_lines(lines: DataFrame, columns: Sequence[str] = C.CONTRACT_COLUMNS) -> DataFrame:
    """Keep line_id, file_id and the contract columns as text; absent ones are null."""
    present = {c.lower(): c for c in lines.columns}
    cols = [F.col(present["line_id"]).cast("bigint").alias("line_id"), F.col(present["file_id"]).cast("bigint").alias("file_id")]
    for c in columns:
        if c in present:
            cols.append(F.col(present[c]).cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return lines.select(*cols)


def header_mapping(files: DataFrame, columns: Sequence[str] = C.CONTRACT_COLUMNS) -> DataFrame:
    """One row per header field: file_id, position, raw_name, column_name, in_contract."""
    fields = files.select("file_id", F.posexplode(F.split(F.col("header_text"), ",", -1)).alias("pos", "raw_name"))
    return fields.select(
        F.col("file_id").cast("bigint"),
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.lower("raw_name").alias("column_name"),
        F.lower("raw_name").isin(*columns).alias("in_contract"),
    )


def header_presence(files: DataFrame, columns: Sequence[str] = C.CONTRACT_COLUMNS) -> DataFrame:
    """Per file, one boolean ``has_<column>`` telling whether its header names that column."""
    names = F.transform(F.split(F.col("header_text"), ",", -1), lambda x: F.lower(x))
    return files.select(
        "file_id", *[F.array_contains(names, F.lit(c)).alias(f"has_{c}") for c in columns]
    )


def with_line_blocks(lines: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``: (rank of the line by line_id within its file - 1) div block_rows."""
    ranked = dense_ids(lines, ["file_id", "line_id"], "_g")
    first = ranked.groupBy("file_id").agg(F.min("_g").alias("_g0"))
    return (
        lookup(ranked, first, ["file_id"], "inner")
        .withColumn("block", F.floor((F.col("_g") - F.col("_g0")) / F.lit(block_rows)).cast("bigint"))
        .drop("_g", "_g0")
    )


def prune_profile(lines: DataFrame, by: Sequence[str], columns: Sequence[str] = C.CONTRACT_COLUMNS) -> DataFrame:
    """Per group ``by``: for each column, ``why_<c>`` the reason it is pruned (all_null /
    all_zero) or null, and ``keep_<c>`` true when it is not pruned."""
    keys = set(C.KEYS)
    aggs = []
    for c in columns:
        aggs.append(f"max(CASE WHEN NOT {blank_sql(c)} THEN 1 ELSE 0 END) AS `_v_{c}`")
        if c not in keys:
            aggs.append(f"max(CASE WHEN {nonzero_sql(c)} THEN 1 ELSE 0 END) AS `_z_{c}`")
    prof = lines.groupBy(*by).agg(*[F.expr(a) for a in aggs])
    whys = []
    for c in columns:
        if c in keys:
            whys.append(f"CASE WHEN `_v_{c}` = 0 THEN '{ALL_NULL}' END AS `why_{c}`")
        else:
            whys.append(f"CASE WHEN `_v_{c}` = 0 THEN '{ALL_NULL}' WHEN `_z_{c}` = 0 THEN '{ALL_ZERO}' END AS `why_{c}`")
    prof = prof.selectExpr(*[q(b) for b in by], *whys)
    return prof.selectExpr("*", *[f"`why_{c}` IS NULL AS `keep_{c}`" for c in columns])


def pruned_columns(profile: DataFrame, by: Sequence[str], columns: Sequence[str] = C.CONTRACT_COLUMNS) -> DataFrame:
    """Long form of a prune profile: one row per group and pruned column, with the reason."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"why_{c}").alias("reason")) for c in columns])
    )
    return (
        profile.select(*by, stacked.alias("p"))
        .select(*by, "p.column_name", "p.reason")
        .where(F.col("reason").isNotNull())
    )


def parse_keys(lines: DataFrame) -> DataFrame:
    """line_id, parsed rfc_anon and ejercicio with their parse states."""
    rfc, rfc_state = parse_key(C.RFC, "bigint")
    year, year_state = parse_key(C.YEAR, "int")
    return lines.select(
        "line_id",
        rfc.alias(C.RFC),
        rfc_state.alias("rfc_state"),
        year.alias(C.YEAR),
        year_state.alias("year_state"),
    )


def parse_measures(lines: DataFrame, measures: Sequence[str] = C.MEASURES) -> DataFrame:
    """One row per line and non-null amount text: raw, exact value, storage value and state."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("raw")) for m in measures])
    )
    long = lines.select("line_id", stacked.alias("m")).select("line_id", "m.column_name", "m.raw")
    long = long.where(F.col("raw").isNotNull())
    value, stored, state = parse_amount("raw")
    return long.select(
        "line_id", "column_name", "raw", value.alias("value"), stored.alias("stored"), state.alias("state")
    )
