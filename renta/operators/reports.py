"""Operational and business reports over the store and the warehouse.

Each report is a function of DataFrames returning a lazy DataFrame; literals
of the original reports are parameters with the same defaults.  Top-k reports
order by the ranking columns with a deterministic tie-break, which Spark plans
as a per-partition top-k followed by a final merge (no global sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.joins import lookup

LOG_COLUMNS = C.columns_of(C.RUN_LOG)


def recent_runs(log: DataFrame, k: int = 2) -> DataFrame:
    """The k most recent load runs, newest first."""
    return log.select(*LOG_COLUMNS).orderBy(F.desc("logid")).limit(k)


def _latest_logid(log: DataFrame) -> DataFrame:
    return log.agg(F.max("logid").alias("logid_fk"))


def status_counts(declarations: DataFrame, errors: DataFrame, run_id: int = 2) -> DataFrame:
    """Declarations by status among those valid in any run or with an error linked in ``run_id``."""
    linked = (
        errors.where((F.col("logid_fk") == run_id) & F.col("id_declaracion_fk").isNotNull())
        .select(F.col("id_declaracion_fk").alias("id_declaracion"))
        .distinct()
        .withColumn("_linked", F.lit(True))
    )
    marked = declarations.select("id_declaracion", "estadovalidacion").join(linked, "id_declaracion", "left")
    counted = marked.where((F.col("estadovalidacion") == C.VALID) | F.col("_linked").isNotNull())
    return counted.groupBy("estadovalidacion").agg(F.count(F.lit(1)).cast("bigint").alias("total_declaraciones"))


def error_frequency(errors: DataFrame, log: DataFrame) -> DataFrame:
    """Error codes of the most recent run, most frequent first."""
    # The latest run id is a one-row aggregate: a proven-small broadcast.
    latest = errors.join(F.broadcast(_latest_logid(log)), "logid_fk", "left_semi")
    return (
        latest.groupBy("codigoerror")
        .agg(F.count(F.lit(1)).cast("bigint").alias("frecuencia"))
        .orderBy(F.desc("frecuencia"), F.asc_nulls_first("codigoerror"))
    )


def error_sample(declarations: DataFrame, errors: DataFrame, log: DataFrame,
                 code: str = C.E_DIFFERENCE, k: int = 10) -> DataFrame:
    """The k lowest-id declarations with an error ``code`` logged in the latest run."""
    hits = (
        errors.where(F.col("codigoerror") == code)
        .join(F.broadcast(_latest_logid(log)), "logid_fk", "left_semi")
        .select(F.col("id_declaracion_fk").alias("id_declaracion"))
        .where(F.col("id_declaracion").isNotNull())
        .distinct()
    )
    cols = C.columns_of(C.DECLARATIONS)
    return declarations.join(hits, "id_declaracion", "left_semi").select(*cols).orderBy("id_declaracion").limit(k)


def duplicate_keys(declarations: DataFrame) -> DataFrame:
    """Taxpayer-year keys held by more than one declaration."""
    return (
        declarations.groupBy(C.RFC, C.YEAR)
        .agg(F.count(F.lit(1)).cast("bigint").alias("numero_de_registros"))
        .where(F.col("numero_de_registros") > 1)
    )


def list_years(dim_time: DataFrame) -> DataFrame:
    return dim_time.select("tiempo_key", C.YEAR).orderBy(C.YEAR)


def fact_count(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count(F.lit(1)).cast("bigint").alias("total_hechos"))


def flat_facts(fact: DataFrame, years: DataFrame, quality: DataFrame | None = None, taxpayers: DataFrame | None = None) -> DataFrame:
    """Facts joined to the given dimensions: the form in which the reports below take them."""
    out = lookup(fact, years, ["tiempo_key"], "inner")
    if quality is not None:
        # The quality dimension has four fixed rows.
        out = out.join(F.broadcast(quality), "calidad_key")
    return out if taxpayers is None else lookup(out, taxpayers, ["contribuyente_key"], "inner")


def fact_sample(fact: DataFrame, taxpayers: DataFrame, years: DataFrame, quality: DataFrame, k: int = 20) -> DataFrame:
    """The first k facts by year, then fact key, with their dimension attributes."""
    dated = lookup(fact.select("declaracion_key", *C.FACT_KEYS, "it_aa", "td_aa", "upaptu_c_aa"), years, ["tiempo_key"], "inner")
    first = dated.orderBy(C.YEAR, "declaracion_key").limit(k)
    # Only k rows are left to join to the other dimensions.
    joined = taxpayers.join(F.broadcast(first), "contribuyente_key").join(F.broadcast(quality), "calidad_key")
    return joined.select(
        "declaracion_key", C.RFC, C.YEAR, "estado_validacion", "codigo_error_principal", "it_aa", "td_aa", "upaptu_c_aa"
    ).orderBy(C.YEAR, "declaracion_key")


def totals_by_year(facts: DataFrame) -> DataFrame:
    """Exact sums of cumulative income and taxable result per fiscal year."""
    return (
        facts.groupBy(C.YEAR)
        .agg(
            F.sum("it_aa").cast("decimal(30,4)").alias("TotalIngresosAcumulables"),
            F.sum("rfis_c_aa").cast("decimal(30,4)").alias("TotalResultadoFiscal"),
        )
        .orderBy(C.YEAR)
    )


def quality_by_year(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(C.YEAR, "estado_validacion", "codigo_error_principal")
        .agg(F.count(F.lit(1)).cast("bigint").alias("NumeroDeDeclaraciones"))
        .orderBy(C.YEAR, F.desc("NumeroDeDeclaraciones"), "codigo_error_principal")
    )


def avg_tax_by_quality(facts: DataFrame, codes: Sequence[str] = (C.NO_ERROR, C.E_DIFFERENCE)) -> DataFrame:
    return (
        facts.where(F.col("codigo_error_principal").isin(*codes)).groupBy(C.YEAR, "codigo_error_principal")
        .agg(
            F.avg("isreje_c_aa").cast("double").alias("Promedio_ISR_Ejercicio"),
            F.count(F.lit(1)).cast("bigint").alias("NumeroDeDeclaraciones"),
        )
        .orderBy(C.YEAR, "codigo_error_principal")
    )


def top_losses(facts: DataFrame, year: int = 2015, k: int = 5) -> DataFrame:
    """The k taxpayers with the largest summed positive tax loss in ``year``."""
    losses = facts.where((F.col(C.YEAR) == year) & (F.col("pfe_c_aa") > 0))
    return (
        losses.groupBy(C.RFC).agg(F.sum("pfe_c_aa").cast("decimal(30,4)").alias("TotalPerdidaFiscal_2015"))
        .orderBy(F.desc("TotalPerdidaFiscal_2015"), C.RFC)
        .limit(k)
    )


def profit_sharing_by_year(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("ptu_aa") > 0).groupBy(C.YEAR)
        .agg(
            F.avg("ptu_aa").cast("double").alias("Promedio_PTU_Pagada"),
            F.count_distinct(C.RFC).cast("bigint").alias("NumeroDeEmpresasQuePagaronPTU"),
        )
        .orderBy(C.YEAR)
    )


def approx_profit_sharing_payers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As profit_sharing_by_year, with a HyperLogLog++ estimate of the distinct payers."""
    return (
        facts.where(F.col("ptu_aa") > 0).groupBy(C.YEAR)
        .agg(
            F.avg("ptu_aa").cast("double").alias("Promedio_PTU_Pagada"),
            F.approx_count_distinct(C.RFC, rsd).cast("double").alias("approx_payers"),
        )
        .orderBy(C.YEAR)
    )
