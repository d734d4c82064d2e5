"""Copying the store and the warehouse to a relational database, and reading tables back.

Uses Spark's JDBC source and sink, so any database with a JDBC driver on the
classpath works.  Writes are batched per task; reads of large tables are split
on a numeric id column into parallel range queries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from renta import contract as C
from renta.sources.store import Store

ID_COLUMNS = {
    C.DECLARATIONS: "id_declaracion",
    C.ERRORS: "errorid",
    C.RUN_LOG: "logid",
    C.DIM_TAXPAYER: "contribuyente_key",
    C.DIM_TIME: "tiempo_key",
    C.DIM_QUALITY: "calidad_key",
    C.FACT: "declaracion_key",
}


def export_tables(store: Store, url: str, properties: Mapping[str, str],
                  tables: Sequence[str] = tuple(ID_COLUMNS), batch_size: int = 10_000, mode: str = "overwrite") -> None:
    """Write the given store and warehouse tables to the database, parents before children."""
    order = [t for t in (C.RUN_LOG, C.DECLARATIONS, C.ERRORS, C.DIM_TAXPAYER, C.DIM_TIME, C.DIM_QUALITY, C.FACT)
             if t in tables]
    for t in order:
        (store.table(t).write.mode(mode).option("batchsize", batch_size)
         .jdbc(url, t, properties=dict(properties)))


def read_back(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partitions: int = 8) -> DataFrame:
    """Read a table back, split into ``partitions`` range queries on its id column."""
    props = dict(properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({ID_COLUMNS[table]}) AS lo, MAX({ID_COLUMNS[table]}) AS hi "
                                  f"FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=ID_COLUMNS[table], lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


__all__ = ["export_tables", "read_back"]
