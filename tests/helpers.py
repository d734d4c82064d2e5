"""Small hand-built inputs for the load and warehouse tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from renta import contract as C

HEADER = ",".join(C.CONTRACT_COLUMNS)


def files(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (file_id, expected_year[, header_text[, day offset]])."""
    out = []
    for r in rows:
        file_id, year = r[0], r[1]
        header = r[2] if len(r) > 2 and r[2] is not None else HEADER
        day = r[3] if len(r) > 3 else file_id
        out.append((file_id, f"file_{file_id}.csv", year, dt.datetime(2020, 1, 1) + dt.timedelta(days=day), header))
    return spark.createDataFrame(
        out, "file_id bigint, source_file string, expected_year int, received_at timestamp_ntz, header_text string"
    )


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """rows: dicts with line_id, file_id and any contract columns as text."""
    data = [tuple([r["line_id"], r["file_id"]] + [r.get(c) for c in C.CONTRACT_COLUMNS]) for r in rows]
    schema = "line_id bigint, file_id bigint, " + ", ".join(f"{c} string" for c in C.CONTRACT_COLUMNS)
    return spark.createDataFrame(data, schema)


def line(line_id: int, file_id: int, rfc: str | None, year: str | None, **amounts) -> dict:
    r = {"line_id": line_id, "file_id": file_id, C.RFC: rfc, C.YEAR: year}
    r.update(amounts)
    return r


def empty_store(spark: SparkSession):
    return tuple(spark.createDataFrame([], C.SCHEMAS[t]) for t in (C.DECLARATIONS, C.ERRORS, C.RUN_LOG))
