"""Reading the incoming files, incoming lines and the prior store from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from renta import contract as C

RETURN_FILES = "return_files"
RETURN_LINES = "return_lines"
STORED_RETURNS = "stored_returns"
STORED_ERRORS = "stored_errors"
LOAD_LOG = "load_log"
COLUMN_RULES = "column_rules"

# Which store table each prior-store input provides.
STORE_INPUTS = {C.DECLARATIONS: STORED_RETURNS, C.ERRORS: STORED_ERRORS, C.RUN_LOG: LOAD_LOG}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


@dataclass
class Sources:
    """The tables a load and a rebuild start from."""

    files: DataFrame
    lines: DataFrame
    stored_returns: DataFrame
    stored_errors: DataFrame
    load_log: DataFrame
    source_dir: str

    @property
    def store_paths(self) -> dict[str, str]:
        return {t: table_path(self.source_dir, n) for t, n in STORE_INPUTS.items()}


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    def r(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    return Sources(
        files=r(RETURN_FILES),
        lines=r(RETURN_LINES),
        stored_returns=C.conform(r(STORED_RETURNS), C.DECLARATIONS),
        stored_errors=C.conform(r(STORED_ERRORS), C.ERRORS),
        load_log=C.conform(r(LOAD_LOG), C.RUN_LOG),
        source_dir=source_dir,
    )
