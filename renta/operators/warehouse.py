"""Star-schema warehouse: taxpayer, year and data-quality dimensions and the fact.

Surrogate keys are dense ranks of the natural key (dimensions) or of
id_declaracion (facts), computed without a single-partition window.  The
principal error of a declaration is the code of its lowest linked errorid,
a ``min_by`` aggregate that pre-aggregates per task.  The quality dimension
has four fixed rows and the year dimension one row per fiscal year, so both
are broadcast; the taxpayer dimension grows with the data and is joined by
a size-checked lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.joins import lookup
from renta.operators.keys import dense_ids, ranged_ids

DROP = "drop"
AS_OTHER = "other"


def dim_time(declarations: DataFrame) -> DataFrame:
    """One row per distinct fiscal year of all declarations, keyed 1, 2, ... in year order."""
    years = declarations.select(F.col(C.YEAR).cast("int")).where(F.col(C.YEAR).isNotNull()).distinct()
    return dense_ids(years, [C.YEAR], "tiempo_key").select("tiempo_key", C.YEAR)


def dim_taxpayer(declarations: DataFrame) -> DataFrame:
    """One row per distinct taxpayer of all declarations, keyed 1, 2, ... in rfc_anon order."""
    ids = declarations.select(F.col(C.RFC).cast("bigint")).where(F.col(C.RFC).isNotNull()).distinct()
    return dense_ids(ids, [C.RFC], "contribuyente_key").select("contribuyente_key", C.RFC)


def dim_quality(spark: SparkSession) -> DataFrame:
    """The four fixed (status, principal error) pairs."""
    return spark.createDataFrame(list(C.QUALITY_PAIRS), C.SCHEMAS[C.DIM_QUALITY])


def first_errors(errors: DataFrame) -> DataFrame:
    """Per linked declaration: the lowest errorid and its code."""
    linked = errors.where(F.col("id_declaracion_fk").isNotNull())
    return linked.groupBy(F.col("id_declaracion_fk").alias("id_declaracion")).agg(
        F.min("errorid").alias("first_errorid"),
        F.min_by("codigoerror", "errorid").alias("first_code"),
    )


def declaration_quality(declarations: DataFrame, errors: DataFrame, quality: DataFrame) -> DataFrame:
    """Each declaration with its first error, principal code and quality key (null if no pair matches)."""
    decl = declarations.select("id_declaracion", "estadovalidacion", *[c for c in declarations.columns
                                                                        if c not in ("id_declaracion", "estadovalidacion")])
    firsts = first_errors(errors)
    with_first = decl.join(firsts, "id_declaracion", "left")
    code = F.coalesce(
        F.col("first_code"),
        F.when(F.col("estadovalidacion") == C.VALID, F.lit(C.NO_ERROR)).otherwise(F.lit(C.OTHER)),
    )
    pairs = quality.select(
        F.col("estado_validacion").alias("estadovalidacion"),
        F.col("codigo_error_principal"),
        "calidad_key",
    )
    classified = with_first.withColumn("codigo_error_principal", code)
    # Four rows: a proven-small broadcast.
    return classified.join(F.broadcast(pairs), ["estadovalidacion", "codigo_error_principal"], "left")


@dataclass
class Warehouse:
    """The four tables of a star schema, or the rows to append to them."""

    dim_taxpayer: DataFrame
    dim_time: DataFrame
    dim_quality: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            C.DIM_TAXPAYER: self.dim_taxpayer,
            C.DIM_TIME: self.dim_time,
            C.DIM_QUALITY: self.dim_quality,
            C.FACT: self.fact,
        }


class RebuiltWarehouse(Warehouse):
    """A warehouse of a store's declarations and errors, each part planned when first asked for."""

    def __init__(self, declarations: DataFrame, errors: DataFrame, unmapped: str = DROP):
        self.declarations, self.errors, self.unmapped = declarations, errors, unmapped

    @cached_property
    def dim_taxpayer(self) -> DataFrame:
        return dim_taxpayer(self.declarations)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time(self.declarations)

    @cached_property
    def dim_quality(self) -> DataFrame:
        return dim_quality(self.declarations.sparkSession)

    @cached_property
    def classified(self) -> DataFrame:
        """Every declaration with its principal code and quality key."""
        return _with_other(declaration_quality(self.declarations, self.errors, self.dim_quality), self.unmapped)

    @cached_property
    def reported(self) -> DataFrame:
        """The facts by their natural keys, in place of surrogate ones: what reports need, without numbering anything."""
        return self.classified.where(~_dropped()).withColumnRenamed("estadovalidacion", "estado_validacion")

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.declarations, self.classified, self.dim_taxpayer, self.dim_time)


def _with_other(classified: DataFrame, unmapped: str) -> DataFrame:
    """With ``unmapped='other'`` a missing quality key becomes OTRO."""
    if unmapped != AS_OTHER:
        return classified
    return classified.withColumn("calidad_key", F.coalesce("calidad_key", F.lit(C.OTHER_QUALITY_KEY).cast("bigint")))


def _dropped() -> Column:
    """No quality pair, or no natural key: the dimensions hold every key that is not null."""
    return F.col("calidad_key").isNull() | F.col(C.RFC).isNull() | F.col(C.YEAR).isNull()


def resolve_keys(classified: DataFrame, taxpayers: DataFrame, years: DataFrame) -> DataFrame:
    """Attach the taxpayer and time keys."""
    with_tax = lookup(classified, taxpayers, [C.RFC], "left")
    return lookup(with_tax, years, [C.YEAR], "left")


def build_fact(declarations: DataFrame, classified: DataFrame, taxpayers: DataFrame, years: DataFrame, first_key: int = 0) -> DataFrame:
    """Facts: declarations whose three keys resolve, keyed densely in id_declaracion order.

    Keys are resolved and numbered on rows without amounts; the amounts, most of
    a declaration, then move once, to be joined to their keys.
    """
    own = ["id_declaracion", C.RFC, C.YEAR, "_status"]
    status = F.coalesce("estadovalidacion", F.lit("")).alias("_status")
    resolved = resolve_keys(classified.select(*own[:-1], status, "calidad_key"), taxpayers, years).where(
        F.col("contribuyente_key").isNotNull() & F.col("tiempo_key").isNotNull() & F.col("calidad_key").isNotNull()
    )
    numbered = ranged_ids(resolved, "id_declaracion", "_key", first_key, own[1:])
    # Repeated declarations have neighbouring keys, which their rows then share out.
    keys = numbered.groupBy(*own).agg(F.min("_key").alias("_key"), *[F.min(k).alias(k) for k in C.FACT_KEYS])
    nth = F.row_number().over(Window.partitionBy(*own).orderBy("id_declaracion"))
    facts = declarations.select(*own[:-1], status, *C.MEASURES).join(keys, own)
    return C.conform(facts.withColumn("declaracion_key", F.col("_key") + nth - 1), C.FACT)


def rebuild(declarations: DataFrame, errors: DataFrame, unmapped: str = DROP) -> RebuiltWarehouse:
    """Rebuild the dimensions and the fact from the store; the previous warehouse is ignored."""
    return RebuiltWarehouse(declarations, errors, unmapped)


def dropped_from_fact(warehouse: RebuiltWarehouse) -> DataFrame:
    """Declarations left out of the fact, with the status and code that matched no pair."""
    return warehouse.classified.where(_dropped()).select(
        "id_declaracion", F.col(C.RFC).cast("bigint"), F.col(C.YEAR).cast("int"), "estadovalidacion",
        "codigo_error_principal",
    )


def unresolved_audit(warehouse: RebuiltWarehouse) -> DataFrame:
    """One row: declarations read, keys not resolved per dimension, rows dropped and facts."""
    counts = warehouse.classified.agg(
        F.count(F.lit(1)).alias("declarations"),
        F.count_if(F.col(C.RFC).isNull()).alias("null_taxpayer_key"),
        F.count_if(F.col(C.YEAR).isNull()).alias("null_time_key"),
        F.count_if(F.col("calidad_key").isNull()).alias("null_quality_key"),
        F.count_if(_dropped()).alias("dropped"),
    )
    return counts.select(
        *[F.col(x).cast("bigint") for x in ("declarations", "null_taxpayer_key", "null_time_key", "null_quality_key", "dropped")],
        (F.col("declarations") - F.col("dropped")).cast("bigint").alias("facts"),
    )


def check_integrity(declarations: DataFrame, errors: DataFrame, log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One row per offence (check, id); empty on a healthy store and warehouse."""
    decl_ids = declarations.select(F.col("id_declaracion").alias("id_declaracion_fk")).distinct()
    run_ids = log.select(F.col("logid").alias("logid_fk")).distinct()
    bad_decl = (
        errors.where(F.col("id_declaracion_fk").isNotNull())
        .join(decl_ids, "id_declaracion_fk", "left_anti")
        .select(F.lit("error_declaration").alias("check"), F.col("errorid").alias("id"))
    )
    # One run may log a large share of all errors: its rows stay where they are.
    bad_run = (
        lookup(errors.where(F.col("logid_fk").isNotNull()).select("errorid", "logid_fk"), run_ids, ["logid_fk"], "left_anti")
        .select(F.lit("error_run").alias("check"), F.col("errorid").alias("id"))
    )
    repeated = (
        declarations.groupBy(C.RFC, C.YEAR).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(C.RFC, C.YEAR)
    )
    bad_key = lookup(declarations.select("id_declaracion", C.RFC, C.YEAR), repeated, [C.RFC, C.YEAR], "left_semi").select(
        F.lit("declaration_key").alias("check"), F.col("id_declaracion").alias("id")
    )
    fact = warehouse.fact
    orphan = fact.select("declaracion_key", *C.FACT_KEYS)
    for dim, key in ((warehouse.dim_taxpayer, "contribuyente_key"), (warehouse.dim_time, "tiempo_key"),
                     (warehouse.dim_quality, "calidad_key")):
        # Facts share few years and quality pairs, and one taxpayer may have many.
        orphan = lookup(orphan, dim.select(key, F.lit(True).alias(f"_in_{key}")).dropDuplicates([key]), [key], "left")
    bad_fact = orphan.where(
        F.col("_in_contribuyente_key").isNull() | F.col("_in_tiempo_key").isNull() | F.col("_in_calidad_key").isNull()
    ).select(F.lit("fact_dimension").alias("check"), F.col("declaracion_key").alias("id"))

    def repeated_members(dim: DataFrame, key: str, natural: list[str]) -> DataFrame:
        dup = dim.groupBy(*natural).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*natural)
        return dim.join(dup, natural, "left_semi").select(F.lit("dimension_key").alias("check"), F.col(key).alias("id"))

    bad_dim = (
        repeated_members(warehouse.dim_taxpayer, "contribuyente_key", [C.RFC])
        .unionByName(repeated_members(warehouse.dim_time, "tiempo_key", [C.YEAR]))
        .unionByName(repeated_members(warehouse.dim_quality, "calidad_key", ["estado_validacion", "codigo_error_principal"]))
    )
    return (
        bad_decl.unionByName(bad_run).unionByName(bad_key).unionByName(bad_fact).unionByName(bad_dim)
        .select(F.col("check").cast("string"), F.col("id").cast("bigint")).distinct()
    )


def merge_increment(current: Warehouse, new_declarations: DataFrame, errors: DataFrame) -> Warehouse:
    """Add newly stored declarations to an existing warehouse without renumbering its members.

    New years and taxpayers get keys after each dimension's largest, in
    natural-key order; matched new declarations become facts after the
    largest declaracion_key, in id_declaracion order.  Returns the rows to
    append (``tables()``).
    """

    def max_of(df: DataFrame, col: str):
        return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).first()[0]

    new_years = (
        new_declarations.select(F.col(C.YEAR).cast("int")).distinct()
        .join(current.dim_time.select(C.YEAR), C.YEAR, "left_anti")
    )
    add_years = dense_ids(new_years, [C.YEAR], "tiempo_key", max_of(current.dim_time, "tiempo_key")).select("tiempo_key", C.YEAR)
    new_tax = (
        new_declarations.select(F.col(C.RFC).cast("bigint")).distinct()
        .join(current.dim_taxpayer.select(C.RFC), C.RFC, "left_anti")
    )
    add_tax = dense_ids(new_tax, [C.RFC], "contribuyente_key", max_of(current.dim_taxpayer, "contribuyente_key")).select(
        "contribuyente_key", C.RFC
    )
    taxpayers = current.dim_taxpayer.unionByName(add_tax)
    years = current.dim_time.unionByName(add_years)
    ids = new_declarations.select(F.col("id_declaracion").alias("id_declaracion_fk"))
    own_errors = errors.where(F.col("id_declaracion_fk").isNotNull()).join(ids, "id_declaracion_fk", "left_semi")
    classified = declaration_quality(new_declarations, own_errors, current.dim_quality)
    add_fact = build_fact(new_declarations, classified, taxpayers, years, max_of(current.fact, "declaracion_key"))
    return Warehouse(add_tax, add_years, current.dim_quality.limit(0), add_fact)
