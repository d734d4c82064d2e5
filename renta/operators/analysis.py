"""Analyses that follow companies and amounts across incomes, fiscal years and loads.

All are grouped aggregates or windows over narrow rows.  Windows are
partitioned by taxpayer, who has one declaration a year; whatever ranks or
adds up a whole fiscal year is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.joins import lookup
from renta.operators.keys import dense_ids

AMOUNT_SUM = "decimal(30,4)"


def _total(column: Column | str) -> Column:
    return F.sum(column).cast(AMOUNT_SUM)


def tax_by_income_decile(facts: DataFrame, parts: int = 10) -> DataFrame:
    """Income, taxable result and tax per fiscal year and tenth of its companies, from the lowest incomes to the highest.

    Facts are ranked by income, then id, over range-sorted partitions, so no
    year is sorted in one task.  Deciles of a year differ by at most one fact.
    """
    order = [C.YEAR, "it_aa", "id_declaracion"]
    ranked = dense_ids(facts.where(F.col("it_aa").isNotNull()).select(*order, "rfis_c_aa", "isreje_c_aa"), order, "at")
    years = ranked.groupBy(C.YEAR).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).checkpoint()
    # The first n % parts deciles hold one fact more than the others.
    longer = f"(n % {parts}) * (n div {parts} + 1)"
    decile = F.expr(f"CASE WHEN at - first < {longer} THEN (at - first) div (n div {parts} + 1) "
                    f"ELSE n % {parts} + (at - first - {longer}) div (n div {parts}) END + 1").cast("int")
    return lookup(ranked, years, [C.YEAR], "inner").groupBy(C.YEAR, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("declarations"), F.min("it_aa").alias("min_income"), F.max("it_aa").alias("max_income"),
        _total("it_aa").alias("income"), _total("rfis_c_aa").alias("taxable_result"), _total("isreje_c_aa").alias("tax"),
    ).withColumn("tax_rate", F.when(F.col("income") != 0, F.col("tax").cast("double") / F.col("income").cast("double")))


def filer_flow_by_year(declarations: DataFrame) -> DataFrame:
    """Per fiscal year: who files anew, continues, returns or has stopped, and how the income of those who continue grew."""
    filed = declarations.groupBy(C.RFC, C.YEAR).agg(_total("it_aa").alias("it"))
    own = Window.partitionBy(C.RFC).orderBy(C.YEAR)
    steps = filed.select(C.YEAR, "it", F.lag(C.YEAR).over(own).alias("last"), F.lag("it").over(own).alias("last_it"),
                         F.lead(C.YEAR).over(own).alias("next"))
    continued = F.coalesce(F.col("last") == F.col(C.YEAR) - 1, F.lit(False))
    both = continued & F.col("it").isNotNull() & F.col("last_it").isNotNull()
    years = steps.groupBy(C.YEAR).agg(
        F.count(F.lit(1)).alias("filers"), F.count_if(F.col("last").isNull()).alias("new_filers"), F.count_if(continued).alias("continuing"),
        F.count_if(F.col("last").isNotNull() & ~continued).alias("returning"),
        F.count_if(F.coalesce(F.col("next") != F.col(C.YEAR) + 1, F.lit(True))).alias("leaving"),
        _total(F.when(both, F.col("it"))).alias("income"), _total(F.when(both, F.col("last_it"))).alias("previous_income")).checkpoint()
    stopped = years.select((F.col(C.YEAR) + 1).alias(C.YEAR), F.col("leaving").alias("stopped"))
    growth = F.when(F.col("previous_income") != 0, F.col("income").cast("double") / F.col("previous_income").cast("double") - 1)
    return years.join(stopped, C.YEAR, "left").select(
        C.YEAR, "filers", "new_filers", "continuing", "returning", F.coalesce("stopped", F.lit(0)).cast("bigint").alias("stopped"),
        "income", "previous_income", growth.alias("growth"))


def loss_balances(declarations: DataFrame) -> DataFrame:
    """Each company's tax losses by year: opening balance, declared, applied, untraced and closing balance.

    What is left after a year's use never falls below 0, which makes it a sum
    held above zero: the running sum of all changes, less its lowest value so
    far where that is negative.
    """
    def positive(column: str) -> Column:
        return F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)).cast("decimal(20,4)")

    years = declarations.groupBy(C.RFC, C.YEAR).agg(_total(positive("pfe_c_aa")).alias("declared"), _total(positive("pfea_aa")).alias("applied"))
    own = Window.partitionBy(C.RFC).orderBy(C.YEAR)
    none = F.lit(0).cast(AMOUNT_SUM)
    change = F.coalesce(F.lag("declared").over(own), none) - F.col("applied")
    summed = years.withColumn("change", change).withColumn("sum", F.sum("change").over(own).cast(AMOUNT_SUM))
    left = (F.col("sum") - F.least(none, F.min("sum").over(own))).cast(AMOUNT_SUM)
    closed = summed.withColumn("closing", (left + F.col("declared")).cast(AMOUNT_SUM))
    opened = closed.withColumn("opening", F.coalesce(F.lag("closing").over(own), none))
    untraced = F.greatest(F.col("applied") - F.col("opening"), none).cast(AMOUNT_SUM)
    return opened.select(C.RFC, C.YEAR, "opening", "declared", "applied", untraced.alias("untraced"), "closing")


def error_trend_by_year(declarations: DataFrame, errors: DataFrame) -> DataFrame:
    """Errors of all runs per code and fiscal year, and their number per 1000 declarations of that year."""
    logged = errors.groupBy("codigoerror", F.col("ejercicio_ref").alias(C.YEAR)).agg(F.count(F.lit(1)).alias("errors"))
    held = declarations.groupBy(C.YEAR).agg(F.count(F.lit(1)).alias("declarations")).checkpoint()
    rate = F.when(F.col("declarations") > 0, 1000 * F.col("errors") / F.col("declarations")).cast("double")
    return lookup(logged, held, [C.YEAR]).withColumn("declarations", F.coalesce("declarations", F.lit(0)).cast("bigint")).select(
        "codigoerror", C.YEAR, "errors", "declarations", rate.alias("errors_per_1000"))


def reconcile_amounts(classified: DataFrame, lines: DataFrame, last_stored: int) -> DataFrame:
    """Income and taxable result per fiscal year and fate of every declaration and incoming line.

    ``classified`` are all declarations with their quality key; those with ids
    after ``last_stored`` came from lines.
    """
    amounts = ("it_aa", "rfis_c_aa")
    reported = F.when(F.col("calidad_key").isNotNull(), "reported").otherwise("dropped")
    old = (F.col("id_declaracion") <= last_stored).cast("int")
    refused = lines.where(F.col("outcome").isin(C.OUT_DUPLICATE, C.OUT_REJECTED))
    every = classified.select(C.YEAR, reported.alias("fate"), old.alias("old"), *amounts).unionByName(refused.select(
        F.col("k_year").alias(C.YEAR), F.col("outcome").alias("fate"), F.lit(0).alias("old"), *[F.col(f"s_{m}").alias(m) for m in amounts]))
    return every.groupBy(C.YEAR, "fate").agg(F.sum("old").cast("bigint").alias("stored_before"), F.sum(1 - F.col("old")).cast("bigint").alias("lines"),
                                             _total("it_aa").alias("income"), _total("rfis_c_aa").alias("taxable_result"))


def load_summaries(facts: DataFrame) -> DataFrame:
    """What each run's facts add to the yearly reports, in sums that can be added up; facts stored before have no run.

    A company counts as a payer in the first run in which it paid for the year.
    """
    run = F.coalesce("logid", F.lit(0)).cast("bigint").alias("logid")
    paid = F.when(F.col("ptu_aa") > 0, F.col("ptu_aa"))
    sums = facts.groupBy(C.YEAR, run).agg(
        F.count(F.lit(1)).alias("added"), _total("it_aa").alias("income"), _total("rfis_c_aa").alias("taxable_result"),
        _total(paid).alias("paid"), F.count(paid).alias("payments"))
    payers = facts.where(paid.isNotNull()).groupBy(C.YEAR, C.RFC).agg(F.min(run).alias("logid")).groupBy(C.YEAR, "logid").agg(F.count(F.lit(1)).alias("payers"))
    return sums.join(payers, [C.YEAR, "logid"], "left")


def reports_by_load(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """The yearly reports as each run (file_id, logid) left them: one row per run and fiscal year with a fact by then."""
    none = F.lit(0).cast("bigint")
    before = runs.sparkSession.createDataFrame([(None, 0)], "file_id bigint, logid bigint")
    years = summaries.groupBy(C.YEAR).agg(F.min("logid").alias("first"))
    # Both sides are small, a row per run and per year, and each pair is a row of the result.
    pairs = before.unionByName(runs.select("file_id", "logid")).join(F.broadcast(years), F.col("logid") >= F.col("first")).drop("first")
    so_far = Window.partitionBy(C.YEAR).orderBy("logid")
    amounts, counts = ("income", "taxable_result", "paid"), ("payments", "payers")
    sums = pairs.join(summaries, [C.YEAR, "logid"], "left").withColumns({
        "facts": F.sum("added").over(so_far), **{c: F.sum(c).over(so_far).cast(AMOUNT_SUM) for c in amounts},
        **{c: F.sum(c).over(so_far) for c in counts}})
    mean = (F.col("paid") / F.when(F.col("payments") > 0, F.col("payments"))).cast("decimal(24,8)").cast("double")
    return sums.where("file_id is not null").select(
        "file_id", "logid", C.YEAR, F.coalesce("added", none).alias("added"), F.col("facts").alias("NumeroDeDeclaraciones"),
        F.col("income").alias("TotalIngresosAcumulables"), F.col("taxable_result").alias("TotalResultadoFiscal"),
        mean.alias("Promedio_PTU_Pagada"), F.coalesce("payers", none).alias("NumeroDeEmpresasQuePagaronPTU"))
