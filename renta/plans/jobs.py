"""Ready-to-run jobs: each reads the source tables from a folder and returns a DataFrame.

``source_dir`` holds ``return_files``, ``return_lines``, ``stored_returns``,
``stored_errors``, ``load_log`` and ``column_rules`` as Parquet.  Jobs that
only report on the outcome of a load compute it without writing; jobs whose
purpose is to change the store write to a fresh store under the cluster's
checkpoint folder, attached to the source tables without copying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renta import contract as C
from renta.functions.parsing import key_sql
from renta.operators import analysis, clean, profile, reports
from renta.operators import warehouse as W
from renta.operators.joins import lookup
from renta.operators.load import outcome_counts, prepare_lines, rank_files, readable_lines
from renta.operators.versions import declaration_versions as versions_of
from renta.plans.loading import LoadOptions, LoadPlan, plan_load
from renta.session import configure
from renta.sources.store import scratch_root
from renta.sources.tables import COLUMN_RULES, RETURN_FILES, RETURN_LINES, Sources, read_sources, read_table


def _contract(spark: SparkSession, source_dir: str):
    return C.contract_from_rules(read_table(spark, source_dir, COLUMN_RULES))


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return read_sources(spark, source_dir)


def loaded(spark: SparkSession, source_dir: str) -> LoadPlan:
    """All incoming files loaded against the prior store, without writing."""
    s = _sources(spark, source_dir)
    options = LoadOptions(contract=_contract(spark, source_dir))
    return plan_load(s.files, s.lines, s.stored_returns, s.stored_errors, s.load_log, options)


def warehouse_after_load(spark: SparkSession, source_dir: str) -> W.RebuiltWarehouse:
    plan = loaded(spark, source_dir)
    return W.rebuild(plan.declarations, plan.errors)


def warehouse_of_store(spark: SparkSession, source_dir: str, unmapped: str = W.DROP) -> W.RebuiltWarehouse:
    s = _sources(spark, source_dir)
    return W.rebuild(s.stored_returns, s.stored_errors, unmapped)


# -- incoming lines ----------------------------------------------------------------------


def header_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each header field of each incoming file mapped to a contract column by lower-cased name."""
    return clean.header_mapping(_sources(spark, source_dir).files)


def prune_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract columns a load discards per file because they are empty or only zero."""
    lines = clean.conform_lines(_sources(spark, source_dir).lines)
    return clean.pruned_columns(clean.prune_profile(lines, ["file_id"]), ["file_id"])


def profile_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, range and median of every column of each incoming file, beside the median of the file before."""
    s = _sources(spark, source_dir)
    return profile.profile_files(s.files, clean.conform_lines(s.lines))


def prune_columns_by_block(spark: SparkSession, source_dir: str, block_rows: int = 100_000) -> DataFrame:
    """As prune_columns, decided per block of ``block_rows`` consecutive lines of a file."""
    lines = clean.with_line_blocks(clean.conform_lines(_sources(spark, source_dir).lines), block_rows)
    by = ["file_id", "block"]
    return clean.pruned_columns(clean.prune_profile(lines, by), by)


def parse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw taxpayer id and year text parsed into integers, with their parse state."""
    return clean.parse_keys(clean.conform_lines(_sources(spark, source_dir).lines))


def parse_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null amount text parsed into an exact value and a storage value."""
    return clean.parse_measures(clean.conform_lines(_sources(spark, source_dir).lines))


def validate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule violation of every incoming line, in contract order."""
    configure(spark)
    # Rules look at a line and its file only: neither the store nor the lines' outcomes are needed.
    files = rank_files(read_table(spark, source_dir, RETURN_FILES)).withColumn("logid", F.lit(None).cast("bigint")).checkpoint()
    lines = prepare_lines(readable_lines(read_table(spark, source_dir, RETURN_LINES), files), files, _contract(spark, source_dir))
    return lines.select("line_id", F.posexplode("errors").alias("pos", "e")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("seq"),
        "e.nombrecampo", "e.codigoerror", "e.valorcampoproblematico",
    )


def line_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each incoming line is stored valid, stored invalid, a duplicate or rejected."""
    lines = loaded(spark, source_dir).lines
    return lines.select(
        "line_id", "file_id", F.col("k_rfc").alias(C.RFC), F.col("k_year").alias(C.YEAR), "rule_errors", "outcome"
    )


def link_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every error the loads log, numbered, with the declaration it links to."""
    return loaded(spark, source_dir).new_errors.select("errorid", "line_id", "codigoerror", "id_declaracion_fk")


def reconcile_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: line outcomes against the run counters, and whether they balance."""
    plan = loaded(spark, source_dir)
    counts = outcome_counts(plan.lines)
    runs = plan.runs.select("file_id", "registrosvalidoscargados", "registrosinvalidos")
    zero = F.lit(0).cast("bigint")
    out = runs.join(counts, "file_id", "left").select(
        "file_id",
        *[F.coalesce(c, zero).alias(c) for c in ("lines", "valid", "invalid", "duplicate", "rejected")],
        "registrosvalidoscargados", "registrosinvalidos",
    )
    balanced = (
        (F.col("lines") == F.col("valid") + F.col("invalid") + F.col("duplicate") + F.col("rejected"))
        & (F.col("registrosvalidoscargados") == F.col("valid"))
        & (F.col("registrosinvalidos") == F.col("invalid") + F.col("duplicate") + F.col("rejected"))
    )
    return out.withColumn("balanced", balanced)


def approx_taxpayers_by_year(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and estimated distinct taxpayers per file year, to size loads."""
    s = _sources(spark, source_dir)
    files = s.files.select("file_id", "expected_year")
    lines = s.lines.selectExpr("file_id", f"{key_sql(C.RFC, 'bigint')[0]} AS {C.RFC}")
    per_year = lookup(lines, files, ["file_id"], "inner")
    return per_year.groupBy("expected_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct(C.RFC, rsd).cast("double").alias("approx_taxpayers"),
    )


# -- reports on the store after the load -------------------------------------------------


def recent_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_runs(loaded(spark, source_dir).log)


def status_counts(spark: SparkSession, source_dir: str, run_id: int = 2) -> DataFrame:
    plan = loaded(spark, source_dir)
    return reports.status_counts(plan.declarations, plan.errors, run_id)


def error_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = loaded(spark, source_dir)
    return reports.error_frequency(plan.errors, plan.log)


def error_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = loaded(spark, source_dir)
    return reports.error_sample(plan.declarations, plan.errors, plan.log)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_keys(loaded(spark, source_dir).declarations)


def list_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.list_years(warehouse_after_load(spark, source_dir).dim_time)


def fact_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_count(warehouse_after_load(spark, source_dir).reported)


def fact_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_after_load(spark, source_dir)
    return reports.fact_sample(w.fact, w.dim_taxpayer, w.dim_time, w.dim_quality)


def totals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.totals_by_year(warehouse_after_load(spark, source_dir).reported)


def quality_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quality_by_year(warehouse_after_load(spark, source_dir).reported)


def avg_tax_by_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_tax_by_quality(warehouse_after_load(spark, source_dir).reported)


def top_losses(spark: SparkSession, source_dir: str, year: int = 2015, k: int = 5) -> DataFrame:
    return reports.top_losses(warehouse_after_load(spark, source_dir).reported, year, k)


def profit_sharing_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_sharing_by_year(warehouse_after_load(spark, source_dir).reported)


def approx_profit_sharing_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_profit_sharing_payers(warehouse_after_load(spark, source_dir).reported)


def error_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each rule fails per fiscal year, over all runs."""
    plan = loaded(spark, source_dir)
    return analysis.error_trend_by_year(plan.declarations, plan.errors)


def tax_by_income_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How income and tax spread over companies, from the lowest to the highest income tenth of each year."""
    return analysis.tax_by_income_decile(warehouse_after_load(spark, source_dir).reported)


def filer_flow_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxpayers that file anew, continue, return or stop per fiscal year."""
    return analysis.filer_flow_by_year(loaded(spark, source_dir).declarations)


def loss_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax losses that each company has declared, used and still has open, by year."""
    return analysis.loss_balances(loaded(spark, source_dir).declarations)


def reconcile_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all income between the incoming files and the yearly reports went."""
    plan = loaded(spark, source_dir)
    return analysis.reconcile_amounts(W.rebuild(plan.declarations, plan.errors).classified, plan.lines, plan.last_stored)


def declaration_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each declaration; current and superseded ones are written as tables of their own."""
    s = _sources(spark, source_dir)
    made = versions_of(s.stored_returns, loaded(spark, source_dir).lines)
    path = scratch_root(spark, "versions")
    made.write.partitionBy("is_current").parquet(path)  # is_current=true and is_current=false
    return spark.read.schema(made.schema).parquet(path).select(made.columns)


def reports_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly reports as each load leaves them.

    Each run's facts are summed once; a report after a run adds up these sums.
    The reports of every run are written in a folder of its own.
    """
    plan = loaded(spark, source_dir)
    run = plan.new_declarations.select("id_declaracion", "logid")
    facts = W.rebuild(plan.declarations, plan.errors).reported.select("id_declaracion", C.RFC, C.YEAR, "it_aa", "rfis_c_aa", "ptu_aa")
    summaries = analysis.load_summaries(facts.join(run, "id_declaracion", "left")).checkpoint()
    made = analysis.reports_by_load(summaries, plan.files.select("file_id", "logid"))
    path = scratch_root(spark, "reports")
    made.write.partitionBy("logid").parquet(path)
    return spark.read.schema(made.schema).parquet(path).select(made.columns)


# -- warehouse of the prior store --------------------------------------------------------


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.dim_time(_sources(spark, source_dir).stored_returns)


def dim_taxpayer(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.dim_taxpayer(_sources(spark, source_dir).stored_returns)


def declaration_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    q = W.declaration_quality(s.stored_returns, s.stored_errors, W.dim_quality(spark))
    return q.select("id_declaracion", "estadovalidacion", "first_errorid", "codigo_error_principal",
                    F.col("calidad_key").cast("bigint"))


def build_fact_unmapped_other(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_of_store(spark, source_dir, W.AS_OTHER).fact


def dropped_from_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.dropped_from_fact(warehouse_of_store(spark, source_dir))


def unresolved_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.unresolved_audit(warehouse_of_store(spark, source_dir))


def check_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    w = W.rebuild(s.stored_returns, s.stored_errors)
    return W.check_integrity(s.stored_returns, s.stored_errors, s.load_log, w)



# -- loads of given files into an empty store ---------------------------------------------


def empty_store(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Empty declaration, error and run-log tables with their stored schemas."""
    return tuple(spark.createDataFrame([], C.SCHEMAS[t]) for t in (C.DECLARATIONS, C.ERRORS, C.RUN_LOG))


def load_into_empty_store(files: DataFrame, lines: DataFrame) -> LoadPlan:
    """Load the given files, in arrival order, into an empty store (runs 1, 2, ...)."""
    spark = files.sparkSession
    configure(spark)
    decl, err, log = empty_store(spark)
    return plan_load(files, lines, decl, err, log)


def load_counts(plan: LoadPlan) -> DataFrame:
    """Per file year and metric: lines read, outcomes, the run's invalid counter and each error code logged."""
    years = plan.files.select("file_id", F.col("expected_year").alias("file_year"), "logid")
    counts = outcome_counts(plan.lines).join(years, "file_id")
    runs = plan.runs.select("file_id", "registrosinvalidos")
    per_file = counts.join(runs, "file_id")
    metrics = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(col).cast("bigint").alias("value"))
        for name, col in (("rows_read", "lines"), ("stored_valid", "valid"), ("stored_invalid", "invalid"),
                          ("duplicate", "duplicate"), ("rejected", "rejected"),
                          ("registrosinvalidos", "registrosinvalidos"))
    ]))
    outcome_rows = per_file.select("file_year", metrics.alias("m")).select("file_year", "m.metric", "m.value")
    codes = [C.E_REQUIRED, C.E_UNEXPECTED, C.E_NEGATIVE, C.E_DIFFERENCE, C.E_SUM, C.E_INSERT, C.E_INSERT_INVALID]
    grid = years.crossJoin(plan.files.sparkSession.createDataFrame([(c,) for c in codes], "metric string"))
    logged = plan.new_errors.groupBy(F.col("logid_fk").alias("logid"), F.col("codigoerror").alias("metric")).agg(
        F.count(F.lit(1)).cast("bigint").alias("value")
    )
    code_rows = grid.join(logged, ["logid", "metric"], "left").select(
        "file_year", "metric", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )
    return outcome_rows.unionByName(code_rows).select(F.col("file_year").cast("int"), "metric", "value")


def warehouse_counts(plan: LoadPlan, years: tuple[int, int] = (2014, 2015)) -> DataFrame:
    """One row: declarations, taxpayers, years, facts of two years and declarations dropped."""
    w = W.rebuild(plan.declarations, plan.errors)
    y1, y2 = years
    facts = w.reported.agg(
        F.count_if(F.col(C.YEAR) == y1).cast("bigint").alias(f"facts_{y1}"),
        F.count_if(F.col(C.YEAR) == y2).cast("bigint").alias(f"facts_{y2}"),
        F.count(F.lit(1)).cast("bigint").alias("_facts"),
    )
    decl = plan.declarations.agg(F.count(F.lit(1)).cast("bigint").alias("declarations"))
    tax = w.dim_taxpayer.agg(F.count(F.lit(1)).cast("bigint").alias("taxpayers"))
    yrs = w.dim_time.agg(F.count(F.lit(1)).cast("bigint").alias("years"))
    return decl.crossJoin(tax).crossJoin(yrs).crossJoin(facts).select(
        "declarations", "taxpayers", "years", f"facts_{y1}", f"facts_{y2}",
        (F.col("declarations") - F.col("_facts")).alias("dropped"),
    )


def totals_after_load(plan: LoadPlan) -> DataFrame:
    """Income and taxable-result totals per year after rebuilding the warehouse from the load."""
    return reports.totals_by_year(W.rebuild(plan.declarations, plan.errors).reported)
