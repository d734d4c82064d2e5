"""Validated, incremental load of return files, planned as set operations.

Loading files one run after another, each line seeing the store left by the
lines before it, is equivalent to one set-based computation over all lines
in load order (files by arrival, lines by line_id):

* a line is *rejected* when a key is missing or not an integer, or an
  unpruned amount cannot be stored; rejected lines claim no key;
* the first storable line of a key owns it, unless the store already holds
  that key; every other storable line of the key is a *duplicate*;
* an owner is stored *valid* without rule violations, else *invalid*.

"First" is a ``min`` per key, computed with map-side partial aggregation, so a
key repeated on a third of all lines costs one pre-aggregated row per task
rather than a hot partition.  The owners are then found back by line_id, a
unique key, so no join here is skewed by a popular taxpayer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renta import contract as C
from renta.functions.parsing import KEY_OK, amount_sql, is_number_sql, key_sql, q, wide_decimal_sql
from renta.functions.rules import description, violations_sql
from renta.operators.clean import conform_lines, header_presence, prune_profile, with_line_blocks
from renta.operators.joins import lookup
from renta.operators.keys import dense_ids

FILE_SCOPE = "file"
BLOCK_SCOPE = "block"
DEFAULT_BLOCK_ROWS = 100_000


def rank_files(files: DataFrame) -> DataFrame:
    """Files in load order: ``file_rank`` 1, 2, ... by received_at, then file_id.

    ``unreadable`` (false when absent) marks a file that is missing or malformed:
    its run closes Fallido with zero counters and none of its lines is read.
    """
    unreadable = F.coalesce(F.col("unreadable"), F.lit(False)) if "unreadable" in files.columns else F.lit(False)
    return dense_ids(
        files.select("file_id", "source_file", "expected_year", "received_at", "header_text",
                     unreadable.alias("unreadable")),
        ["received_at", "file_id"],
        "file_rank",
    )


def readable_lines(lines: DataFrame, files_ranked: DataFrame) -> DataFrame:
    """The lines of the given files that can be read; one row per file on the small side."""
    keep = files_ranked.where(~F.col("unreadable")).select("file_id")
    return lookup(lines, keep, ["file_id"], "left_semi")


def _file_info(files_ranked: DataFrame, contract: Sequence[C.ColumnRule]) -> DataFrame:
    cols = [c.name for c in contract]
    presence = header_presence(files_ranked.select("file_id", "header_text"), cols)
    return files_ranked.select("file_id", "file_rank", "logid", "expected_year").join(presence, "file_id")


def prepare_lines(
    lines: DataFrame,
    files_ranked: DataFrame,
    contract: Sequence[C.ColumnRule] = C.CONTRACT,
    scope: str = FILE_SCOPE,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Parse, prune and validate every line of the given files.

    ``files_ranked`` carries file_rank and logid per file.  The result has the
    raw and parsed keys (``k_rfc``, ``k_year`` with ``rfc_state``,
    ``year_state``), the storage values ``s_<m>`` of the amounts (null when
    pruned), the violation array ``errors`` and the ``rejected`` flag, and for
    rejected lines a dump of their raw text.

    One pass over the text finds the columns to prune, a second parses it.
    """
    cols = [c.name for c in contract]
    measures = [c.name for c in contract if not c.is_key]
    lines = conform_lines(lines, cols)
    by = ["file_id"]
    if scope == BLOCK_SCOPE:
        lines, by = with_line_blocks(lines, block_rows), ["file_id", "block"]
    kept = prune_profile(lines, by, cols).select(*by, *[f"keep_{m}" for m in measures])
    # One row per file or block: its run, its expected year and the amounts that count.
    info = kept.join(_file_info(files_ranked, contract), "file_id").selectExpr(
        *by, "file_rank", "logid", "expected_year", *[f"`keep_{m}` AND `has_{m}` AS `keep_{m}`" for m in measures]).checkpoint()
    rfc, rfc_state = key_sql(C.RFC, "bigint")
    year, year_state = key_sql(C.YEAR, "int")
    place = ["line_id", "file_id", "file_rank", "logid", "expected_year", *by[1:]]
    keys = {C.RFC: (C.RFC, "k_rfc", "rfc_state"), C.YEAR: (C.YEAR, "k_year", "year_state")}
    # Copying such wide rows costs more than parsing them: each step passes on only what later ones use, the raw text in one piece.
    fixed = [q(c) for c in (*place, *[c.name for c in contract if c.is_key], "k_rfc", "rfc_state", "k_year", "year_state")]
    texts = lookup(lines, info, by, "inner").selectExpr(
        *fixed[:-4], f"{rfc} AS k_rfc", f"{rfc_state} AS rfc_state", f"{year} AS k_year", f"{year_state} AS year_state",
        f"struct({', '.join(q(c) for c in cols)}) AS raw",
        *[f"`keep_{m}` AND {is_number_sql(m)} AS `n_{m}`" for m in measures],
    )
    parsed = texts.selectExpr(*fixed, "raw", *[f"`n_{m}`" for m in measures], *[
        f"CASE WHEN `n_{m}` THEN {wide_decimal_sql(f'raw.`{m}`')} END AS `w_{m}`" for m in measures])
    values, stored, over = zip(*[amount_sql(f"n_{m}", f"w_{m}") for m in measures])
    amounts = parsed.selectExpr(
        *fixed, "raw", *[f"{s} AS `s_{m}`" for m, s in zip(measures, stored)], *[f"{v} AS `v_{m}`" for m, v in zip(measures, values)],
        f"array_contains(array({', '.join(over)}), true) AS overflow")
    rejected = f"(rfc_state <> '{KEY_OK}' OR year_state <> '{KEY_OK}' OR overflow)"
    errors = violations_sql(keys, {m: f"v_{m}" for m in measures}, "expected_year", contract)
    return amounts.selectExpr(*fixed, *[f"`s_{m}`" for m in measures], "overflow", f"{errors} AS errors", f"{rejected} AS rejected",
                              f"CASE WHEN {rejected} THEN to_json(raw) END AS raw_dump")


def classify(prepared: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add ``owner_rank`` and ``outcome`` (valid, invalid, duplicate, rejected) to prepared lines.

    ``stored_keys`` holds the (rfc_anon, ejercicio) of the declarations already
    stored; those keys block every incoming line.  Lines that will be stored
    are ranked 1, 2, ... in load order; all others have no rank.
    """
    candidates = prepared.where(~F.col("rejected")).select(
        F.col("k_rfc").alias(C.RFC), F.col("k_year").alias(C.YEAR), "file_rank", "line_id"
    )
    first = candidates.groupBy(C.RFC, C.YEAR).agg(F.min(F.struct("file_rank", "line_id")).alias("first"))
    held = stored_keys.select(F.col(C.RFC).cast("bigint"), F.col(C.YEAR).cast("int"))
    owners = dense_ids(first.join(held, [C.RFC, C.YEAR], "left_anti").select("first.*"), ["file_rank", "line_id"], "owner_rank")
    out = prepared.join(owners.select("line_id", "owner_rank"), "line_id", "left")
    outcome = (
        F.when(F.col("rejected"), F.lit(C.OUT_REJECTED))
        .when(F.col("owner_rank").isNull(), F.lit(C.OUT_DUPLICATE))
        .when(F.size("errors") == 0, F.lit(C.OUT_VALID))
        .otherwise(F.lit(C.OUT_INVALID))
    )
    return out.withColumn("rule_errors", F.size("errors").cast("int")).withColumn("outcome", outcome)


@dataclass
class LoadedBatch:
    """What a batch of runs adds to the store, plus the per-line outcomes."""

    lines: DataFrame  # classified lines, with the id_declaracion of those stored
    declarations: DataFrame  # new declaration rows with line_id and logid
    errors: DataFrame  # new error rows with line_id and seq
    links: DataFrame  # line_id and the declaration that all errors of the line belong to
    runs: DataFrame  # closing run records, one per file, with file_id


def _run_start(start_ts: dt.datetime, first_rank: int) -> Column:
    """Start time of each run: the batch's start plus its rank in microseconds, keeping order."""
    return F.timestamp_add("MICROSECOND", F.col("file_rank") - F.lit(first_rank), F.lit(start_ts).cast("timestamp_ntz"))


def number_batch(
    classified: DataFrame,
    files_ranked: DataFrame,
    first_declaration_id: int,
    first_error_id: int,
    start_ts: dt.datetime,
    end_ts: dt.datetime,
    user: Column | None = None,
    measures: Sequence[str] = C.MEASURES,
) -> LoadedBatch:
    """Assign dense ids, link errors and summarise each run of a batch.

    Declaration ids continue after ``first_declaration_id`` in load order;
    error ids after ``first_error_id`` by load order, line, then rule
    position, the insertion error of a rejected line last.
    """
    first_rank = files_ranked.agg(F.min("file_rank")).first()[0] or 1
    start = _run_start(start_ts, first_rank)
    lines = classified.withColumns({
        "run_start": start, "id_declaracion": (F.lit(first_declaration_id) + F.col("owner_rank")).cast("bigint")})

    status = F.when(F.col("outcome") == C.OUT_VALID, F.lit(C.VALID)).otherwise(F.lit(C.INVALID))
    declarations = lines.where(F.col("owner_rank").isNotNull()).select(
        "id_declaracion", "line_id", "file_id", "file_rank", "logid",
        F.col("k_rfc").alias(C.RFC), F.col("k_year").alias(C.YEAR),
        *[F.col(f"s_{m}").alias(m) for m in measures],
        F.col("run_start").alias("fechacarga"),
        status.alias("estadovalidacion"),
    )

    ctx = ["line_id", "file_id", "file_rank", "logid", "run_start",
           F.col("k_rfc").alias("rfc_anon_ref"), F.col("k_year").alias("ejercicio_ref")]
    rule_errors = lines.select(*ctx, F.posexplode("errors").alias("pos", "e")).select(
        "line_id", "file_id", "file_rank", "logid", "run_start", "rfc_anon_ref", "ejercicio_ref",
        (F.col("pos") + 1).cast("int").alias("seq"),
        "e.nombrecampo", "e.codigoerror", "e.valorcampoproblematico",
    )
    clean = F.col("rule_errors") == 0
    insert_errors = lines.where(F.col("rejected")).select(
        *ctx,
        (F.col("rule_errors") + 1).cast("int").alias("seq"),
        F.when(clean, F.lit(C.F_INSERT)).otherwise(F.lit(C.F_INSERT_INVALID)).alias("nombrecampo"),
        F.when(clean, F.lit(C.E_INSERT)).otherwise(F.lit(C.E_INSERT_INVALID)).alias("codigoerror"),
        F.col("raw_dump").alias("valorcampoproblematico"),
    )
    errors = dense_ids(rule_errors.unionByName(insert_errors), ["file_rank", "line_id", "seq"], "errorid", first_error_id)

    # Links: an invalid owner takes its own errors and those of earlier rejected
    # lines of its key in the same run.  Errors of duplicates stay unlinked.
    invalid_owned = declarations.where(F.col("estadovalidacion") == C.INVALID)
    own = invalid_owned.select("line_id", F.col("id_declaracion").alias("id_declaracion_fk"))
    owner_of_key = invalid_owned.select(
        C.RFC, C.YEAR, F.col("file_id").alias("o_file"), F.col("line_id").alias("o_line"),
        F.col("id_declaracion").alias("o_id"),
    )
    rejected_keyed = lines.where(
        F.col("rejected") & F.col("k_rfc").isNotNull() & F.col("k_year").isNotNull()
    ).select("line_id", "file_id", F.col("k_rfc").alias(C.RFC), F.col("k_year").alias(C.YEAR))
    adopted = (
        lookup(rejected_keyed, owner_of_key, [C.RFC, C.YEAR], "inner")
        .where((F.col("o_file") == F.col("file_id")) & (F.col("line_id") < F.col("o_line")))
        .select("line_id", F.col("o_id").alias("id_declaracion_fk"))
    )
    links = own.unionByName(adopted)
    errors = errors.join(links, "line_id", "left").withColumn(
        "descripcionerror", description(F.col("nombrecampo"), F.col("codigoerror"), F.col("valorcampoproblematico"))
    ).withColumn("logid_fk", F.col("logid")).withColumn("fechahoraerror", F.col("run_start"))

    runs = summarise_runs(lines, files_ranked, start_ts, first_rank, end_ts, user)
    return LoadedBatch(lines=lines, declarations=declarations, errors=errors, links=links, runs=runs)


def outcome_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid, invalid, duplicate and rejected counts."""
    def n(outcome: str) -> Column:
        return F.sum(F.when(F.col("outcome") == outcome, 1).otherwise(0)).cast("bigint")

    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        n(C.OUT_VALID).alias("valid"),
        n(C.OUT_INVALID).alias("invalid"),
        n(C.OUT_DUPLICATE).alias("duplicate"),
        n(C.OUT_REJECTED).alias("rejected"),
    )


def session_user() -> Column:
    return F.coalesce(F.expr("current_user()"), F.lit(C.DEFAULT_USER))


def run_status(source_file: Column, total: Column, valid: Column) -> tuple[Column, Column]:
    """Final status and message of a run that read ``total`` lines and stored ``valid`` valid ones."""
    invalid = total - valid
    status = F.when(invalid > 0, F.lit(C.RUN_DONE_WITH_ERRORS)).otherwise(F.lit(C.RUN_DONE))
    return status, F.format_string(
        "File %s: %d rows, %d processed, %d valid stored, %d invalid or not stored.", source_file, total, total, valid, invalid)


def line_results(lines: DataFrame) -> DataFrame:
    """What a load did with each line: outcome, id_declaracion (null unless stored), n_errors and first_error."""
    first = F.when(F.size("errors") > 0, F.get("errors", F.lit(0))["codigoerror"]).when(F.col("rejected"), F.lit(C.E_INSERT))
    return lines.select(
        "line_id", "outcome", "id_declaracion",
        (F.col("rule_errors") + F.when(F.col("rejected"), 1).otherwise(0)).cast("int").alias("n_errors"),
        first.alias("first_error"),
    )


def summarise_runs(
    lines: DataFrame,
    files_ranked: DataFrame,
    start_ts: dt.datetime,
    first_rank: int,
    end_ts: dt.datetime,
    user: Column | None = None,
) -> DataFrame:
    """The closing record of every run: status, the four counters and a message."""
    counts = outcome_counts(lines)
    runs = files_ranked.join(counts, "file_id", "left")
    total = F.coalesce("lines", F.lit(0)).cast("bigint")
    valid = F.coalesce("valid", F.lit(0)).cast("bigint")
    invalid = (total - valid).cast("bigint")
    failed = F.col("unreadable")
    done, summary = run_status(F.col("source_file"), total, valid)
    return runs.select(
        "file_id",
        "file_rank",
        F.col("logid").cast("bigint"),
        F.col("source_file").alias("nombrearchivo"),
        _run_start(start_ts, first_rank).alias("fechahorainicio"),
        F.lit(end_ts).cast("timestamp_ntz").alias("fechahorafin"),
        F.when(failed, F.lit(C.RUN_FAILED)).otherwise(done).alias("estadogeneral"),
        total.alias("totalregistrosarchivo"),
        total.alias("registrosprocesados"),
        valid.alias("registrosvalidoscargados"),
        invalid.alias("registrosinvalidos"),
        F.when(failed, F.concat(F.lit("Could not read "), F.col("source_file"), F.lit(".")))
        .otherwise(summary).alias("mensaje"),
        (user if user is not None else session_user()).alias("usuarioejecucion"),
    )


def opening_records(files_ranked: DataFrame, start_ts: dt.datetime, first_rank: int, user: Column | None = None) -> DataFrame:
    """The record each run writes before reading its file: status Iniciado, zero counters."""
    return files_ranked.select(
        "file_id",
        "file_rank",
        F.col("logid").cast("bigint"),
        F.col("source_file").alias("nombrearchivo"),
        _run_start(start_ts, first_rank).alias("fechahorainicio"),
        F.lit(None).cast("timestamp_ntz").alias("fechahorafin"),
        F.lit(C.RUN_STARTED).alias("estadogeneral"),
        F.lit(None).cast("bigint").alias("totalregistrosarchivo"),
        F.lit(0).cast("bigint").alias("registrosprocesados"),
        F.lit(0).cast("bigint").alias("registrosvalidoscargados"),
        F.lit(0).cast("bigint").alias("registrosinvalidos"),
        F.lit(None).cast("string").alias("mensaje"),
        (user if user is not None else session_user()).alias("usuarioejecucion"),
    )
