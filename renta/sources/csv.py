"""Reading headed yearly CSV files into the contract columns, binding by header name.

Files differ in header case, column order and column set, so a single schema
cannot bind them.  Every record is read as its raw text and split into fields
here, so files may have any number of columns and an extra field counts even
when it is empty.  Each contract column is then picked from the position that
its lower-cased name has in its file's header.

Files are read in parallel blocks of lines.  Only files with a line break inside
quotes are read whole, one task each.  The records are written to the checkpoint
folder once, and the order of rows comes from that one scan.

A line with more fields than its header makes its file malformed; ``read_files``
marks such files, and they must not be loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.joins import lookup
from renta.sources.store import staged

# A quoted field, inner quotes doubled.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def split_fields(record: Column) -> Column:
    """The fields of a CSV record as text, without their enclosing quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_QUOTED}|[^,]*+)"), F.lit(1))
    plain = F.transform(found, lambda x: F.when(
        x.rlike('(?s)^".*"$'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.when(record.contains('"'), plain).otherwise(F.split(record, ",", -1))


def _placed(df: DataFrame, record: Column) -> DataFrame:
    """Records with their file, the block of it that they were read from, and their order of reading."""
    name = F.col("source_file") if "source_file" in df.columns else F.col("_metadata.file_name")
    return df.select(
        name.alias("source_file"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), record.alias("_record"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def _records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every non-empty record of the files, the header included."""
    texts = spark.read.text(paths if isinstance(paths, str) else list(paths))
    by_line = staged(_placed(texts.where(F.col("value") != ""), F.col("value")), "records")
    # What is left of a line without its complete quoted fields shows whether one stays open.
    rest = F.regexp_replace("_record", f"(^|,){_QUOTED}", "$1")
    broken = by_line.where(F.col("_record").contains('"') & rest.rlike('(^|,)"')).select("_path", "source_file").distinct()
    broken = broken.checkpoint()
    # The driver lists the input files anyway; these are some of them.
    whole = {r["_path"]: r["source_file"] for r in broken.collect()}
    if not whole:
        return by_line
    # With one column in the schema, any longer record is handed over as its raw text.
    rows = (
        spark.read.schema("_first string, _raw string")
        .option("columnNameOfCorruptRecord", "_raw").option("columnPruning", "false")
        .option("multiLine", "true").option("quote", '"').option("escape", '"')
        .csv(list(whole))
    )
    single = F.concat(F.lit('"'), F.replace("_first", F.lit('"'), F.lit('""')), F.lit('"'))
    by_file = _placed(rows, F.coalesce("_raw", single, F.lit(""))).drop("source_file")
    by_file = staged(lookup(by_file, broken, ["_path"], "inner").select(by_line.columns), "records")
    return lookup(by_line, broken.select("_path"), ["_path"], "left_anti").unionByName(by_file)


def _numbered(records: DataFrame) -> DataFrame:
    """Add ``line_no``: 0 for the header of a file, then 1, 2, ... in file order."""
    # One task reads a block from start to end, so its rows have consecutive ids.
    blocks = records.groupBy("_path", "_block").agg(F.min("_mid").alias("_from"), F.count(F.lit(1)).alias("_n"))
    before = F.expr("sum(_n) OVER (PARTITION BY _path ORDER BY _block) - _n")
    starts = blocks.select("_path", "_block", (before - F.col("_from")).alias("_shift"))
    return lookup(records, starts, ["_path", "_block"], "inner").withColumn(
        "line_no", (F.col("_mid") + F.col("_shift")).cast("bigint"))


def read_files(spark: SparkSession, paths: str | Sequence[str],
               columns: Sequence[str] = C.CONTRACT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(lines, headers): one row per data line, and one row per file with its header facts.

    ``lines`` has source_file, line_no (1-based in file order) and the contract
    columns as text, empty fields null.  ``headers`` has, per file, the header
    fields, their count and ``malformed`` (some line has more fields than the header).
    """
    rows = _numbered(_records(spark, paths)).withColumn("_fields", split_fields(F.col("_record")))
    heads = rows.where("line_no = 0").select("_path", "source_file", F.col("_fields").alias("header")).checkpoint()
    names = F.transform("header", F.lower)
    places = heads.select("_path", F.size("header").alias("n_header"),
                          *[F.array_position(names, c).cast("int").alias(f"_i_{c}") for c in columns])
    bound = lookup(rows.where("line_no > 0"), places, ["_path"], "inner")
    too_long = bound.where(F.size("_fields") > F.col("n_header")).select("_path").distinct()
    headers = heads.join(too_long.withColumn("malformed", F.lit(True)), "_path", "left").select(
        "source_file", "header", F.size("header").alias("n_header"), F.coalesce("malformed", F.lit(False)).alias("malformed"))
    values = [F.expr(f"nullif(CASE WHEN `_i_{c}` > 0 THEN get(_fields, `_i_{c}` - 1) END, '')").alias(c) for c in columns]
    return bound.select("source_file", "line_no", *values), headers


def read_return_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The lines of every well-formed file: source_file, line_no and the 38 contract columns as text."""
    lines, headers = read_files(spark, paths)
    return lookup(lines, headers.where(~F.col("malformed")).select("source_file"), ["source_file"], "left_semi")
