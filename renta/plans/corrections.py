"""Jobs that correct what earlier loads left in the store.

A file can be loaded again or taken out, and stored declarations can be checked
against changed rules.  Each correction changes several tables within one
transaction of the store, so readers see all of it or, if it fails, none.  Only
the parts that hold rows of the corrected run are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renta import contract as C
from renta.functions.rules import description, stored_violations_sql
from renta.operators.joins import lookup
from renta.operators.keys import dense_ids
from renta.operators.load import classify, line_results, number_batch, prepare_lines, rank_files, readable_lines, run_status
from renta.plans.loading import LoadOptions, load_batch, load_files, new_job
from renta.plans.store_jobs import load_options, open_store
from renta.sources.store import Store, now, staged
from renta.sources.tables import Sources


def _earliest(files: DataFrame) -> int | None:
    first = files.orderBy("received_at", "file_id").first()
    return first["file_id"] if first else None


def runs_of_file(store: Store, file_id: int) -> list[int]:
    """The runs that loaded a file and were not undone."""
    closed = store.log().where((F.col("file_id") == file_id) & (F.col("record") == "close"))
    return [r["logid"] for r in closed.select("logid").collect()]


def undo_runs(store: Store, runs: list[int]) -> None:
    """Remove runs with all errors that they logged and all declarations that they stored."""
    for table, column in ((C.ERRORS, "logid_fk"), (C.DECLARATIONS, "logid"), (C.RUN_LOG, "logid")):
        gone: Column = F.coalesce(F.col(column).isin(*runs), F.lit(False))
        store.rewrite(table, lambda rows, gone=gone: rows.where(gone), lambda rows, gone=gone: rows.where(~gone))


def reload_into(store: Store, files: DataFrame, lines: DataFrame, file_id: int, expected_year: int | None = None,
                options: LoadOptions | None = None, stop_hook=None) -> DataFrame:
    """Undo a file's load and load it again, for ``expected_year`` if given; one row per line of the file.

    Its lines are judged against what other runs stored, and all ids continue
    after the largest that remain.  If the load fails, the first one stays.
    """
    chosen = files.where(F.col("file_id") == file_id)
    if expected_year is not None:
        chosen = chosen.withColumn("expected_year", F.lit(expected_year).cast("int"))
    with store.transaction():
        undo_runs(store, runs_of_file(store, file_id))
        loaded = load_batch(store, rank_files(chosen), lines, new_job(), options or LoadOptions(), stop_hook)
    return line_results(loaded.lines)


def withdraw_from(store: Store, files: DataFrame, lines: DataFrame, file_id: int, options: LoadOptions | None = None) -> DataFrame:
    """Take a file out of the store and admit the lines of other loaded files that only its declarations had blocked.

    Returns one row per line that left (``removed``) or entered (``admitted``).
    A file without a run changes nothing.
    """
    options, runs = options or LoadOptions(), runs_of_file(store, file_id)
    status = F.when(F.col("estadovalidacion") == C.VALID, C.OUT_VALID).otherwise(C.OUT_INVALID)
    held = store.read(C.DECLARATIONS).where(F.coalesce(F.col("logid").isin(*runs), F.lit(False)))
    removed = staged(held.select("line_id", F.lit(file_id).cast("bigint").alias("file_id"), C.RFC, C.YEAR, F.lit("removed").alias("change"),
                                 status.alias("outcome"), "id_declaracion"), "removed")
    if not runs:
        return removed
    with store.transaction():
        undo_runs(store, runs)
        # Each file's lines are judged as in its own run, but only those of freed keys count.
        loaded = store.log().where("record = 'close'").select("file_id", "logid")
        others = rank_files(files).join(loaded, "file_id").checkpoint()
        prepared = prepare_lines(readable_lines(lines, others), others, options.contract, options.scope, options.block_rows)
        freed = removed.select(F.col(C.RFC).alias("k_rfc"), F.col(C.YEAR).alias("k_year")).distinct()
        waiting = staged(lookup(prepared, freed, ["k_rfc", "k_year"], "left_semi"), "freed")
        at = now()
        batch = number_batch(classify(waiting, store.read(C.DECLARATIONS).select(C.RFC, C.YEAR)), others,
                             store.max_id(C.DECLARATIONS, "id_declaracion"), 0, at, at)
        admitted = staged(batch.declarations, "admitted")
        store.write_parts({C.DECLARATIONS: admitted})
        links = batch.links.checkpoint()
        store.rewrite(C.ERRORS, lambda rows: lookup(rows, links, ["line_id"], "left_semi"), lambda rows: lookup(
            rows.drop("id_declaracion_fk").where(F.col("line_id").isNotNull()), links, ["line_id"]).unionByName(
            rows.where(F.col("line_id").isNull())))
        _recount(store, admitted)
    entered = admitted.select("line_id", "file_id", C.RFC, C.YEAR, F.lit("admitted").alias("change"), status.alias("outcome"), "id_declaracion")
    return removed.unionByName(entered)


def _recount(store: Store, admitted: DataFrame) -> None:
    """Add newly stored valid lines to the counters of their runs."""
    gained = admitted.groupBy("logid").agg(F.count_if(F.col("estadovalidacion") == C.VALID).alias("gained")).where("gained > 0").checkpoint()

    def recounted(records: DataFrame) -> DataFrame:
        valid = F.col("registrosvalidoscargados") + F.when(F.col("record") == "close", F.coalesce("gained", F.lit(0))).otherwise(0)
        state, message = run_status(F.col("nombrearchivo"), F.col("totalregistrosarchivo"), valid)
        changed = (F.col("record") == "close") & F.col("gained").isNotNull()
        return lookup(records, gained, ["logid"]).withColumns({
            "estadogeneral": F.when(changed, state).otherwise(F.col("estadogeneral")),
            "mensaje": F.when(changed, message).otherwise(F.col("mensaje")),
            "registrosinvalidos": F.when(changed, F.col("totalregistrosarchivo") - valid).otherwise(F.col("registrosinvalidos")),
            "registrosvalidoscargados": valid})

    store.rewrite(C.RUN_LOG, lambda records: lookup(records, gained, ["logid"], "left_semi"), recounted)


def revalidate(store: Store, contract) -> DataFrame:
    """Check every stored declaration under ``contract``, write its new status and replace the errors linked to it.

    Values are checked as they are stored.  The year a declaration was loaded
    for is not stored, so one that had a violation of it keeps that.  New
    errors continue the ids and belong to no run.  Returns id_declaracion,
    old_status, new_status, n_errors and first_error.
    """
    declarations, errors = store.read(C.DECLARATIONS), store.read(C.ERRORS)
    late = errors.where((F.col("codigoerror") == C.E_UNEXPECTED) & F.col("id_declaracion_fk").isNotNull()).select(
        F.col("id_declaracion_fk").alias("id_declaracion"), F.lit(True).alias("other_year")).distinct()
    checked = lookup(declarations, late, ["id_declaracion"]).withColumn("violations", F.expr(stored_violations_sql(contract, "other_year")))
    status = F.when(F.size("violations") == 0, C.VALID).otherwise(C.INVALID)
    found = staged(checked.select("id_declaracion", C.RFC, C.YEAR, F.col("estadovalidacion").alias("old_status"),
                                  status.alias("new_status"), "violations"), "checked")
    exploded = found.select(F.col("id_declaracion").alias("id_declaracion_fk"), F.col(C.RFC).alias("rfc_anon_ref"),
                            F.col(C.YEAR).alias("ejercicio_ref"), F.posexplode("violations").alias("seq", "v"))
    fields = [F.col(f"v.{c}") for c in ("nombrecampo", "codigoerror", "valorcampoproblematico")]
    logged = dense_ids(exploded, ["id_declaracion_fk", "seq"], "errorid", store.max_id(C.ERRORS, "errorid")).select(
        "errorid", "id_declaracion_fk", "rfc_anon_ref", "ejercicio_ref", *fields,
        description(*fields).alias("descripcionerror"), F.lit(now()).cast("timestamp_ntz").alias("fechahoraerror"))
    store.replace({
        C.DECLARATIONS: checked.withColumn("estadovalidacion", status),
        C.ERRORS: errors.where(F.col("id_declaracion_fk").isNull()).unionByName(logged, allowMissingColumns=True),
    })
    return found.select("id_declaracion", "old_status", "new_status", F.size("violations").alias("n_errors"),
                        F.get("violations", F.lit(0))["codigoerror"].alias("first_error"))


# -- jobs on a folder of source tables -----------------------------------------------------


def _loaded_store(spark: SparkSession, source_dir: str) -> tuple[Store, Sources, LoadOptions]:
    store, s = open_store(spark, source_dir)
    options = load_options(spark, source_dir)
    load_files(store, s.files, s.lines, options)
    return store, s, options


def reload_file(spark: SparkSession, source_dir: str, file_id: int | None = None, expected_year: int | None = None) -> DataFrame:
    """Load all files, then undo and repeat the load of one (default: the earliest to arrive)."""
    store, s, options = _loaded_store(spark, source_dir)
    return reload_into(store, s.files, s.lines, _earliest(s.files) if file_id is None else file_id, expected_year, options)


def withdraw_file(spark: SparkSession, source_dir: str, file_id: int | None = None) -> DataFrame:
    """Load all files, then take one (default: the earliest to arrive) out again."""
    store, s, options = _loaded_store(spark, source_dir)
    return withdraw_from(store, s.files, s.lines, _earliest(s.files) if file_id is None else file_id, options)


def revalidate_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every declaration of the prior store again under the current column rules."""
    store, _ = open_store(spark, source_dir)
    return revalidate(store, load_options(spark, source_dir).contract)
