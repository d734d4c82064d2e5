"""The operational store and the warehouse as Parquet tables with a commit log.

Plain Parquet folders are immutable and have no transactions, so every table
is a list of *parts* (folders written once, never modified), and a small
append-only *manifest* says which parts are visible:

* ``part`` rows add a folder to a table; those written by a load batch become
  visible only once the batch is committed;
* ``reset`` rows empty a table from that point on (purge, rewrites), and
  ``drop`` rows take out one part (replaced by one without some rows);
* ``open``, ``commit`` and ``abandon`` rows track load batches.

A batch writes its run-opening records first (visible at once, as the run is
in progress), then its declarations, errors and closing records (invisible),
then a single ``commit`` row that publishes all three together.  Jobs that
undo or correct earlier runs do so within a ``transaction``: its operations are
seen by its own reads only, until one append publishes all of them.  A batch
stopped before its commit leaves parts nobody reads; the next resume marks
its runs ``Fallido``.  A warehouse rebuild writes all four tables, then one
manifest file that swaps them in, so a failed rebuild leaves the previous
warehouse in place.  Assumes a single writer.

The manifest holds one row per operation, so reading it on the driver is
bounded by the number of loads and rebuilds, not by the data.  Nothing here
deletes files: parts of earlier generations simply stop being referenced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renta import contract as C

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("needs_commit", T.BooleanType()),
        T.StructField("job", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)

# The run log keeps, besides its own columns, the file a run loaded, the load
# job that ran it and the kind of record (base, open, close, abandon).
LOG_EXTRA = [
    T.StructField("file_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("record", T.StringType()),
]
LOG_SCHEMA = T.StructType(list(C.SCHEMAS[C.RUN_LOG].fields) + LOG_EXTRA)
# Declarations keep the incoming line and the run that they were loaded from, and errors their line.
DECLARATION_SCHEMA = T.StructType([*C.SCHEMAS[C.DECLARATIONS].fields, T.StructField("line_id", T.LongType()),
                                   T.StructField("logid", T.LongType())])
ERROR_SCHEMA = T.StructType([*C.SCHEMAS[C.ERRORS].fields, T.StructField("line_id", T.LongType())])
_STORED = {C.RUN_LOG: LOG_SCHEMA, C.DECLARATIONS: DECLARATION_SCHEMA, C.ERRORS: ERROR_SCHEMA}
_RECORD_RANK = {"base": 0, "open": 1, "close": 2, "abandon": 2}


def table_schema(table: str) -> T.StructType:
    return _STORED.get(table, C.SCHEMAS[table])


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Store:
    """A folder holding the seven tables and their manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list | None = None
        self._held: list | None = None  # operations of an open transaction

    # -- manifest -------------------------------------------------------------------------

    def _manifest_rows(self) -> list:
        if self._entries is None:
            try:
                self._entries = sorted(
                    self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/{MANIFEST}").collect(),
                    key=lambda r: r["seq"],
                )
            except Exception as exc:  # an absent manifest means an empty store
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._entries = []
        return self._entries + (self._held or [])

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Publish all changes made inside together when it ends, or none of them if it fails."""
        if self._held is not None:
            raise RuntimeError("a transaction is already open")
        self._held = []
        try:
            yield self
            held, self._held = self._held, None
            if held:
                self._write_manifest(held)
        finally:
            self._held = None

    def _append(self, rows: Iterable[Mapping]) -> None:
        start = max((r["seq"] for r in self._manifest_rows()), default=0)
        at = now()
        data = []
        for i, r in enumerate(rows, start=1):
            data.append(
                Row(seq=start + i, kind=r["kind"], table_name=r.get("table_name"), path=r.get("path"), batch=r.get("batch"),
                    needs_commit=r.get("needs_commit", False), job=r.get("job"), at=at)
            )
        if self._held is not None:
            self._held += data
        else:
            self._write_manifest(data)

    def _write_manifest(self, data: list[Row]) -> None:
        self.spark.createDataFrame(data, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/{MANIFEST}"
        )
        self._entries = [*(self._entries or []), *data]  # with a single writer, no need to read it back

    def _batches(self, kind: str) -> set[int]:
        return {r["batch"] for r in self._manifest_rows() if r["kind"] == kind}

    def committed(self) -> set[int]:
        return self._batches("commit")

    def open_batches(self, job: str | None = None) -> list[int]:
        """Batches begun but neither committed nor abandoned (stopped midway)."""
        done = self._batches("commit") | self._batches("abandon")
        rows = [r for r in self._manifest_rows() if r["kind"] == "open" and r["batch"] not in done]
        return sorted(r["batch"] for r in rows if job is None or r["job"] == job)

    def next_batch(self) -> int:
        return max((r["batch"] or 0 for r in self._manifest_rows() if r["kind"] == "open"), default=0) + 1

    def parts(self, table: str) -> list[str]:
        """Visible part folders of a table."""
        committed = self.committed()
        paths: list[str] = []
        for r in self._manifest_rows():
            if r["table_name"] != table:
                continue
            if r["kind"] == "reset":
                paths = []
            elif r["kind"] == "drop":
                paths = [p for p in paths if p != r["path"]]
            elif r["kind"] == "part" and (not r["needs_commit"] or r["batch"] in committed):
                paths.append(r["path"])
        return paths

    # -- reading --------------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        schema = table_schema(table)
        paths = self.parts(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def log(self) -> DataFrame:
        """The run log as currently known: the latest record of every run."""
        raw = self.read(C.RUN_LOG)
        rank = F.create_map(*[x for k, v in _RECORD_RANK.items() for x in (F.lit(k), F.lit(v))])
        w = Window.partitionBy("logid").orderBy(F.desc(rank[F.coalesce("record", F.lit("base"))]))
        return raw.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")

    def table(self, table: str) -> DataFrame:
        """A table with exactly its stored columns."""
        if table == C.RUN_LOG:
            return C.conform(self.log(), C.RUN_LOG)
        return C.conform(self.read(table), table)

    def max_id(self, table: str, column: str) -> int:
        value = self.read(table).agg(F.max(column)).first()[0]
        return int(value or 0)

    # -- writing --------------------------------------------------------------------------

    def _write(self, table: str, df: DataFrame) -> str:
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        schema = table_schema(table)
        present = set(df.columns)
        df.selectExpr(*[C.cast_sql(f, f.name in present) for f in schema.fields]).write.parquet(path)
        return path

    def write_parts(self, parts: Mapping[str, DataFrame], batch: int | None = None, needs_commit: bool = False,
                    reset: bool = False, job: str | None = None) -> None:
        """Write each table's rows as a new part, then record them all in one manifest append."""
        written = {t: self._write(t, df) for t, df in parts.items()}
        rows = []
        for t, path in written.items():
            if reset:
                rows.append({"kind": "reset", "table_name": t})
            rows.append({"kind": "part", "table_name": t, "path": path, "batch": batch,
                         "needs_commit": needs_commit, "job": job})
        self._append(rows)

    def attach(self, tables: Mapping[str, str]) -> Store:
        """Use existing Parquet tables (by path) as the store's current content, without copying."""
        rows = []
        for t, path in tables.items():
            rows.append({"kind": "reset", "table_name": t})
            rows.append({"kind": "part", "table_name": t, "path": path})
        self._append(rows)
        return self

    def open_batch(self, batch: int, job: str, opening: DataFrame) -> None:
        path = self._write(C.RUN_LOG, opening.withColumn("job", F.lit(job)).withColumn("record", F.lit("open")))
        self._append([
            {"kind": "part", "table_name": C.RUN_LOG, "path": path, "batch": batch, "job": job},
            {"kind": "open", "batch": batch, "job": job},
        ])

    def commit_batch(self, batch: int, job: str, declarations: DataFrame, errors: DataFrame, closing: DataFrame) -> None:
        parts = {
            C.DECLARATIONS: declarations,
            C.ERRORS: errors,
            C.RUN_LOG: closing.withColumn("job", F.lit(job)).withColumn("record", F.lit("close")),
        }
        written = {t: self._write(t, df) for t, df in parts.items()}
        rows = [{"kind": "part", "table_name": t, "path": p, "batch": batch, "needs_commit": True, "job": job}
                for t, p in written.items()]
        rows.append({"kind": "commit", "batch": batch, "job": job})
        self._append(rows)

    def abandon_batch(self, batch: int, job: str | None, at: dt.datetime) -> None:
        """Close the runs of a stopped batch as Fallido with zero counters; its rows stay invisible."""
        raw = self.read(C.RUN_LOG)
        opened = [r for r in self._manifest_rows()
                  if r["kind"] == "part" and r["table_name"] == C.RUN_LOG and r["batch"] == batch and not r["needs_commit"]]
        if opened:
            runs = self.spark.read.schema(LOG_SCHEMA).parquet(*[r["path"] for r in opened])
        else:
            runs = raw.limit(0)
        failed = runs.select(
            "logid", "nombrearchivo", "fechahorainicio",
            F.lit(at).cast("timestamp_ntz").alias("fechahorafin"),
            F.lit(C.RUN_FAILED).alias("estadogeneral"),
            *[F.lit(0).cast("bigint").alias(c) for c in
              ("totalregistrosarchivo", "registrosprocesados", "registrosvalidoscargados", "registrosinvalidos")],
            F.concat(F.lit("Run stopped before completion; nothing from "), F.col("nombrearchivo"),
                     F.lit(" was stored.")).alias("mensaje"),
            "usuarioejecucion", "file_id", "job", F.lit("abandon").alias("record"),
        )
        path = self._write(C.RUN_LOG, failed)
        self._append([
            {"kind": "part", "table_name": C.RUN_LOG, "path": path, "batch": batch, "job": job},
            {"kind": "abandon", "batch": batch, "job": job},
        ])

    def rewrite(self, table: str, touched: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change`` to the parts of a table in which ``touched`` keeps a row; other parts stay as they are."""
        paths = {p.rstrip("/").rsplit("/", 1)[-1]: p for p in self.parts(table)}
        if not paths:
            return
        files = touched(self.read(table).withColumn("_file", F.col("_metadata.file_path"))).select("_file").distinct()
        # A part is a folder, or a single file where a source table was attached.
        names = files.select(F.explode(F.slice(F.split("_file", "/"), -2, 2)).alias("name")).where(F.col("name").isin(*paths)).distinct()
        old = [paths[r["name"]] for r in names.collect()]  # at most one row per part
        if old:
            new = self._write(table, change(self.spark.read.schema(table_schema(table)).parquet(*old)))
            self._append([*[{"kind": "drop", "table_name": table, "path": p} for p in old],
                          {"kind": "part", "table_name": table, "path": new}])

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Rewrite whole tables; all of them switch together in one manifest append."""
        self.write_parts(tables, reset=True)

    def purge(self) -> None:
        """Empty all seven tables, children before parents; ids restart from the empty tables."""
        self._append([{"kind": "reset", "table_name": t} for t in C.PURGE_ORDER])

    def closed_files(self, job: str) -> DataFrame:
        """file_id of every file whose run closed in committed batches of ``job``."""
        return (
            self.read(C.RUN_LOG)
            .where((F.col("record") == "close") & (F.col("job") == job))
            .select("file_id")
            .distinct()
        )


def publish_warehouse(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Replace the three dimensions and the fact together; on failure the old ones stay."""
    store.replace({t: tables[t] for t in C.WAREHOUSE_TABLES})


def append_warehouse(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Append new dimension members and facts, leaving existing rows untouched."""
    store.write_parts({t: df for t, df in tables.items()})


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder."""
    from renta.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back: later uses read only the columns they need."""
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
