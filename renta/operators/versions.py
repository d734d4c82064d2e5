"""Every version of every declaration, so that amended returns take effect and earlier figures stay.

A key's history is its stored declaration and then every line that states it,
in load order.  An entry is a version when an amount differs from the entry
before it.  Histories are compared with one window per key.  A few keys, such
as a placeholder taxpayer, are on a large share of all lines: their histories
are cut into ranges for many tasks, and each range is told the last entry
before it and how many versions came earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.joins import lookup

KEY = (C.RFC, C.YEAR)
ORDER = ("part", "rank", "line")


def declaration_versions(declarations: DataFrame, lines: DataFrame, task_rows: int = 1_000_000) -> DataFrame:
    """Versions 1, 2, ... per (rfc_anon, ejercicio), with ``n_changed`` amounts and ``is_current`` for the last.

    ``lines`` are the classified lines of a load into ``declarations``; lines
    that cannot be stored are no entries.  Null amounts equal only null.
    """
    amounts = F.struct(*C.MEASURES).alias("amounts")
    zero = F.lit(0).cast("bigint")
    before = declarations.select(*KEY, F.lit(0).alias("part"), F.col("id_declaracion").alias("rank"), zero.alias("line"),
                                 F.lit(None).cast("bigint").alias("line_id"), "estadovalidacion", amounts)
    status = F.when(F.col("rule_errors") == 0, C.VALID).otherwise(C.INVALID)
    arrived = lines.where(~F.col("rejected")).select(
        F.col("k_rfc").alias(C.RFC), F.col("k_year").alias(C.YEAR), F.lit(1).alias("part"), F.col("file_rank").alias("rank"),
        F.col("line_id").alias("line"), "line_id", status.alias("estadovalidacion"),
        F.struct(*[F.col(f"s_{m}").alias(m) for m in C.MEASURES]).alias("amounts"))
    entries = before.unionByName(arrived)

    # At most rows / task_rows keys are hot.  Line ids are unique, so a range holds at most task_rows lines.
    hot = entries.groupBy(*KEY).count().where(F.col("count") > task_rows).select(*KEY, F.lit(True).alias("hot")).checkpoint()
    ranged = F.expr(f"CASE WHEN hot THEN array(part, part * rank, line div {task_rows}) ELSE array(0L, 0L, 0L) END")
    placed = lookup(entries, hot, KEY).withColumn("range", ranged)
    ranges = placed.where("hot").groupBy(*KEY, "range").agg(F.max_by("amounts", F.struct(*ORDER)).alias("last"))
    by_range = Window.partitionBy(*KEY).orderBy("range")
    carried = ranges.select(*KEY, "range", F.lag("last").over(by_range).alias("carried")).checkpoint()

    own = Window.partitionBy(*KEY, "range")
    previous = F.coalesce(F.lag("amounts").over(own.orderBy(*ORDER)), F.col("carried"))
    compared = lookup(placed, carried, [*KEY, "range"]).withColumn("previous", previous)
    differing = sum((F.when(F.col(f"amounts.{m}").eqNullSafe(F.col(f"previous.{m}")), 0).otherwise(1) for m in C.MEASURES), F.lit(0))
    versions = compared.withColumn("n_changed", F.when(F.col("previous").isNotNull(), differing)).where("n_changed is null or n_changed > 0")

    made = versions.where("hot").groupBy(*KEY, "range").count()
    earlier = F.sum("count").over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    counted = made.select(*KEY, "range", F.coalesce(earlier, zero).alias("earlier"), F.sum("count").over(Window.partitionBy(*KEY)).alias("all")).checkpoint()
    numbered = lookup(versions.withColumns({"place": F.row_number().over(own.orderBy(*ORDER)), "own": F.count(F.lit(1)).over(own)}),
                      counted, [*KEY, "range"])
    version = (F.coalesce("earlier", zero) + F.col("place")).cast("bigint")
    return numbered.select(*KEY, version.alias("version"), "line_id", "estadovalidacion", F.col("n_changed").cast("int").alias("n_changed"),
                           (version == F.coalesce("all", "own")).alias("is_current"), "amounts.*")
