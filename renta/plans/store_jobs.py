"""Jobs that change the store: loads, purges, deletes and warehouse refreshes.

Each job starts a fresh store under the cluster's checkpoint folder, attached
to the source tables without copying them, performs its writes and returns
what it reads back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators import reports
from renta.operators import warehouse as W
from renta.operators.load import BLOCK_SCOPE, DEFAULT_BLOCK_ROWS, line_results, rank_files
from renta.plans import jobs
from renta.plans.loading import LoadOptions, load_batch, load_files, new_job
from renta.session import configure
from renta.sources.store import Store, append_warehouse, publish_warehouse, scratch_root
from renta.sources.tables import COLUMN_RULES, Sources, read_sources, read_table


def open_store(spark: SparkSession, source_dir: str, name: str = "store") -> tuple[Store, Sources]:
    """A new store whose current content is the source folder's prior store."""
    configure(spark)
    sources = read_sources(spark, source_dir)
    store = Store(spark, scratch_root(spark, name)).attach(sources.store_paths)
    return store, sources


def load_options(spark: SparkSession, source_dir: str, **kw) -> LoadOptions:
    """Options with the contract that the folder's column rules state."""
    return LoadOptions(contract=C.contract_from_rules(read_table(spark, source_dir, COLUMN_RULES)), **kw)


def warehouse_from_store(store: Store) -> W.Warehouse:
    return W.Warehouse(
        store.table(C.DIM_TAXPAYER), store.table(C.DIM_TIME), store.table(C.DIM_QUALITY), store.table(C.FACT),
    )


def rebuild_into(store: Store, unmapped: str = W.DROP) -> W.RebuiltWarehouse:
    """Rebuild the warehouse from the store and publish it as one swap."""
    built = W.rebuild(store.table(C.DECLARATIONS), store.table(C.ERRORS), unmapped)
    publish_warehouse(store, built.tables())
    return built


def rebuild_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the warehouse's dimensions and fact in one publish; the new fact."""
    store, _ = open_store(spark, source_dir)
    rebuild_into(store)
    return store.table(C.FACT)


def load_return_file(spark: SparkSession, source_dir: str, file_id: int | None = None) -> DataFrame:
    """Load one file (default: the earliest to arrive) as one audited run; one row per line."""
    store, s = open_store(spark, source_dir)
    ranked = rank_files(s.files)
    if file_id is None:
        chosen = ranked.where(F.col("file_rank") == 1)
    else:
        chosen = ranked.where(F.col("file_id") == file_id)
    chosen = chosen.withColumn("file_rank", F.lit(1).cast("bigint")).checkpoint(eager=True)
    loaded = load_batch(store, chosen, s.lines, new_job(), load_options(spark, source_dir))
    return line_results(loaded.lines)


def load_all_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every incoming file into the store, one run per file in arrival order."""
    store, s = open_store(spark, source_dir)
    return load_files(store, s.files, s.lines, load_options(spark, source_dir))


def load_all_files_block_scope(spark: SparkSession, source_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """As load_all_files, with empty and zero columns pruned per block of lines instead of per file."""
    store, s = open_store(spark, source_dir)
    runs = load_files(store, s.files, s.lines, load_options(spark, source_dir, scope=BLOCK_SCOPE, block_rows=block_rows))
    return runs.select("file_id", "estadogeneral", "registrosvalidoscargados", "registrosinvalidos")


def new_declarations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every incoming file; the declarations that this appended to the store, with their lines."""
    store, s = open_store(spark, source_dir)
    last = store.max_id(C.DECLARATIONS, "id_declaracion")
    load_files(store, s.files, s.lines, load_options(spark, source_dir))
    columns = [c for c in C.columns_of(C.DECLARATIONS) if c != "id_declaracion"]
    return store.read(C.DECLARATIONS).where(F.col("id_declaracion") > last).select("id_declaracion", "line_id", *columns)


def run_log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every incoming file; the audit record of each run as the store's log has it."""
    store, s = open_store(spark, source_dir)
    last = store.max_id(C.RUN_LOG, "logid")
    load_files(store, s.files, s.lines, load_options(spark, source_dir))
    return store.table(C.RUN_LOG).where(F.col("logid") > last)


def write_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write the rejected ones of classified lines, all raw columns kept, in a folder per run; what was written.

    ``reason`` is the first that applies: missing_key, non_integer_key, overflow.
    """
    def either(state: str):
        return (F.col("rfc_state") == state) | (F.col("year_state") == state)

    reason = (F.when(either("missing"), "missing_key").when(either("not_integer"), "non_integer_key")
              .otherwise("overflow"))
    raw = ", ".join(f"{c} string" for c in C.CONTRACT_COLUMNS)
    rejected = lines.where(F.col("outcome") == C.OUT_REJECTED).select(
        "logid", "line_id", "file_id", reason.alias("reason"), F.from_json("raw_dump", raw).alias("raw")
    ).select("logid", "line_id", "file_id", "reason", "raw.*")
    # A run's lines go to at most 16 tasks, so that runs have few files and a large run is shared out.
    rejected.repartition("logid", F.pmod("line_id", F.lit(16))).write.partitionBy("logid").parquet(folder)
    return lines.sparkSession.read.schema(rejected.schema).parquet(folder)


def quarantine_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside the lines that cannot be stored, with the reason, in a quarantine folder per run."""
    kept = write_quarantine(jobs.loaded(spark, source_dir).lines, scratch_root(spark, "quarantine"))
    return kept.select("line_id", "file_id", "reason", F.col(C.RFC).alias("rfc_anon_raw"),
                       F.col(C.YEAR).alias("ejercicio_raw"))


def rebuild_store_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purge the store, then load every file again: runs, declarations and errors restart at 1."""
    store, s = open_store(spark, source_dir)
    store.purge()
    runs = load_files(store, s.files, s.lines, load_options(spark, source_dir))
    return runs.select("file_id", "logid", "estadogeneral", "registrosvalidoscargados", "registrosinvalidos")


def purge_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty all seven tables (after building a warehouse, so there is one to empty) and count their rows."""
    store, _ = open_store(spark, source_dir)
    rebuild_into(store)
    store.purge()
    counts = [store.read(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("_one")) for t in C.PURGE_ORDER]
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    names = spark.createDataFrame([(t,) for t in C.PURGE_ORDER], "table_name string")
    per = rows.groupBy("table_name").agg(F.count("_one").alias("n"))
    return names.join(per, "table_name", "left").select(
        "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
    )


def cascade_delete_in(store: Store, runs: DataFrame | None = None, declarations: DataFrame | None = None) -> None:
    """Remove runs ``runs`` (logid) and declarations ``declarations`` (id_declaracion), with their errors.

    By default the runs removed are those still ``Iniciado``.  An error goes
    when its logid_fk or id_declaracion_fk names a removed row; null
    references never match.  The three tables are rewritten together.
    """
    log = store.table(C.RUN_LOG)
    if runs is None:
        runs = log.where(F.col("estadogeneral") == C.RUN_STARTED).select("logid")
    spark = store.spark
    if declarations is None:
        declarations = spark.createDataFrame([], "id_declaracion bigint")
    runs = runs.select(F.col("logid").cast("bigint")).distinct()
    declarations = declarations.select(F.col("id_declaracion").cast("bigint")).distinct()
    errors = (
        store.table(C.ERRORS)
        .join(runs.withColumnRenamed("logid", "logid_fk"), "logid_fk", "left_anti")
        .join(declarations.withColumnRenamed("id_declaracion", "id_declaracion_fk"), "id_declaracion_fk", "left_anti")
    )
    store.replace({
        C.ERRORS: errors,
        C.DECLARATIONS: store.read(C.DECLARATIONS).join(declarations, "id_declaracion", "left_anti"),
        C.RUN_LOG: store.log().join(runs, "logid", "left_anti"),
    })


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the runs left Iniciado and their errors; the errors that remain."""
    store, _ = open_store(spark, source_dir)
    cascade_delete_in(store)
    return store.table(C.ERRORS).select("errorid")


def rebuild_after_run_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the runs left Iniciado with their errors, then rebuild; the new fact."""
    store, _ = open_store(spark, source_dir)
    cascade_delete_in(store)
    rebuild_into(store)
    return store.table(C.FACT)


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all files, rebuild the warehouse from the grown store, report totals per year."""
    store, s = open_store(spark, source_dir)
    load_files(store, s.files, s.lines, load_options(spark, source_dir))
    rebuild_into(store)
    return reports.totals_by_year(reports.flat_facts(store.table(C.FACT), store.table(C.DIM_TIME)))


def incremental_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse of the prior store, then load all files and merge only what is new; the whole fact."""
    store, s = open_store(spark, source_dir)
    rebuild_into(store)
    prior_max = store.max_id(C.DECLARATIONS, "id_declaracion")
    load_files(store, s.files, s.lines, load_options(spark, source_dir))
    # New declarations have ids after the largest stored before the load.
    new_decl = store.table(C.DECLARATIONS).where(F.col("id_declaracion") > prior_max)
    added = W.merge_increment(warehouse_from_store(store), new_decl, store.table(C.ERRORS))
    append_warehouse(store, {C.DIM_TAXPAYER: added.dim_taxpayer, C.DIM_TIME: added.dim_time, C.FACT: added.fact})
    return store.table(C.FACT)
