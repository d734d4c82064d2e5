"""The flat dataset behind the business-intelligence dashboard.

One row per fact with its taxpayer, year and data-quality attributes and all
36 amounts, so a dashboard tool reads one table instead of joining the star.
It is written partitioned by fiscal year, which lets the tool prune years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.reports import flat_facts
from renta.plans.store_jobs import open_store, rebuild_into
from renta.sources.store import Store, scratch_root


def dashboard_rows(store: Store) -> DataFrame:
    """The facts of the stored warehouse with their dimension attributes."""
    flat = flat_facts(*(store.table(t) for t in (C.FACT, C.DIM_TIME, C.DIM_QUALITY, C.DIM_TAXPAYER)))
    return flat.select("declaracion_key", C.RFC, C.YEAR, "estado_validacion", "codigo_error_principal", *C.MEASURES)


def write_dashboard(rows: DataFrame, path: str) -> DataFrame:
    """Write the dataset to a new folder, one subfolder per fiscal year; what was written."""
    # A year's rows go to at most 16 tasks, so that years have few files and a large year is shared out.
    rows.repartition(C.YEAR, F.pmod("declaracion_key", F.lit(16))).write.partitionBy(C.YEAR).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dashboard_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the warehouse from the prior store and refresh the dashboard's dataset from it."""
    store, _ = open_store(spark, source_dir)
    rebuild_into(store)
    return write_dashboard(dashboard_rows(store), scratch_root(spark, "dashboard"))
