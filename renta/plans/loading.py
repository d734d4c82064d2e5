"""Audited loads of return files into the store, in arrival order.

Files are loaded in one batch, or in several of consecutive runs where a long
load should keep its progress.  Each batch is one set-based Spark job over its own lines (see ``renta.operators.load``) and commits its
declarations, errors and closing run records together, so a load stopped at
any moment can be resumed: committed runs are skipped, the runs of the
stopped batch are closed ``Fallido`` and their files loaded again.  The
driver only loops over batches; each batch's work is distributed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators.load import (
    DEFAULT_BLOCK_ROWS, FILE_SCOPE, LoadedBatch, classify, number_batch, opening_records,
    prepare_lines, rank_files, readable_lines, summarise_runs,
)
from renta.operators.joins import lookup
from renta.operators.keys import dense_ids
from renta.sources.csv import read_files
from renta.sources.store import Store, now, scratch_root, staged

RUN_COLUMNS = [
    "file_id", "logid", "estadogeneral", "totalregistrosarchivo", "registrosprocesados",
    "registrosvalidoscargados", "registrosinvalidos",
]


@dataclass
class LoadOptions:
    contract: Sequence[C.ColumnRule] = C.CONTRACT
    scope: str = FILE_SCOPE
    block_rows: int = DEFAULT_BLOCK_ROWS
    #: Files committed together; by default all, in one pass over their lines.
    files_per_batch: int | None = None


class StopLoad(Exception):
    """Raised by a stop hook to interrupt a load, as a crash would."""


def _files_in_order(files: DataFrame, skip: DataFrame | None) -> DataFrame:
    pending = files if skip is None else files.join(skip, "file_id", "left_anti")
    return rank_files(pending)


def load_batch(
    store: Store,
    files_ranked: DataFrame,
    lines: DataFrame,
    job: str,
    options: LoadOptions,
    stop_hook=None,
) -> LoadedBatch:
    """Load one batch of files (with consecutive ``file_rank``) as one run each."""
    batch = store.next_batch()
    first_rank = files_ranked.agg(F.min("file_rank")).first()[0]
    first_logid = store.max_id(C.RUN_LOG, "logid")
    files_b = files_ranked.withColumn(
        "logid", (F.lit(first_logid) + F.col("file_rank") - F.lit(first_rank) + 1).cast("bigint")
    ).checkpoint()
    start_ts = now()
    store.open_batch(batch, job, opening_records(files_b, start_ts, first_rank))
    if stop_hook:
        stop_hook("opened", batch)

    stored_keys = store.read(C.DECLARATIONS).select(C.RFC, C.YEAR)
    prepared = staged(prepare_lines(readable_lines(lines, files_b), files_b, options.contract, options.scope,
                                    options.block_rows), "lines")
    loaded = number_batch(
        classify(prepared, stored_keys),
        files_b,
        store.max_id(C.DECLARATIONS, "id_declaracion"),
        store.max_id(C.ERRORS, "errorid"),
        start_ts,
        start_ts,
    )
    if stop_hook:
        stop_hook("numbered", batch)
    end_ts = max(now(), start_ts + dt.timedelta(microseconds=files_b.count()))
    closing = summarise_runs(loaded.lines, files_b, start_ts, first_rank, end_ts)
    store.commit_batch(batch, job, loaded.declarations, loaded.errors, closing)
    return loaded


def load_files(
    store: Store,
    files: DataFrame,
    lines: DataFrame,
    options: LoadOptions | None = None,
    job: str | None = None,
    stop_hook=None,
) -> DataFrame:
    """Load every file, one run each in arrival order, resuming ``job`` if it was stopped.

    Returns one row per given file with its run's logid, status and counters.
    """
    options = options or LoadOptions()
    job = job or uuid.uuid4().hex
    at = now()
    for batch in store.open_batches(job):
        store.abandon_batch(batch, job, at)
    wanted = ["file_id", "source_file", "expected_year", "received_at", "header_text", "unreadable"]
    files = files.select(*[c for c in wanted if c in files.columns])
    ranked = _files_in_order(files, store.closed_files(job)).checkpoint(eager=True)
    n = ranked.count()
    per = max(1, options.files_per_batch or n)
    batches = range((n + per - 1) // per)
    if len(batches) > 1:
        lines = _split_by_batch(store, ranked, lines, per)
    for b in batches:
        own = lines.where(F.col("batch") == b).drop("batch") if len(batches) > 1 else lines
        load_batch(store, ranked.where(F.col("file_rank").between(b * per + 1, (b + 1) * per)), own, job, options, stop_hook)
    return run_results(store, job)


def _split_by_batch(store: Store, ranked: DataFrame, lines: DataFrame, per: int) -> DataFrame:
    """The lines written once in a folder per batch, so that each batch reads only its own."""
    batch = F.floor((F.col("file_rank") - 1) / per).cast("int").alias("batch")
    path = scratch_root(store.spark, "batches")
    placed = lookup(lines.drop("batch"), ranked.select("file_id", batch), ["file_id"], "inner")
    placed.write.partitionBy("batch").parquet(path)
    return store.spark.read.schema(placed.schema).parquet(path)


def load_csv_folder(
    store: Store,
    manifest: DataFrame,
    paths: str | Sequence[str],
    options: LoadOptions | None = None,
    job: str | None = None,
) -> DataFrame:
    """Load the headed CSV files listed in ``manifest`` (file_id, source_file,
    expected_year, received_at), read from ``paths``, one run each in arrival order.

    A listed file that is absent, or has a line with more fields than its
    header, closes its run Fallido with zero counters and stores nothing.
    Lines get ids in file order within each file.
    """
    lines, headers = read_files(store.spark, paths)
    found = headers.select("source_file", F.concat_ws(",", "header").alias("_header"), "malformed")
    listed = manifest.select("file_id", "source_file", "expected_year", "received_at")
    files = lookup(listed, found, ["source_file"], "left").select(
        "file_id", "source_file", "expected_year", "received_at",
        F.coalesce("_header", F.lit("")).alias("header_text"),
        F.coalesce("malformed", F.lit(True)).alias("unreadable"),
    )
    keyed = lookup(lines, listed.select("source_file", "file_id"), ["source_file"], "inner")
    return load_files(store, files, _line_ids(keyed).drop("source_file", "line_no"), options, job)


def _line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id``: 1, 2, ... by file_id, then line_no."""
    files = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("last")).checkpoint()
    if not files.where("n <> last").isEmpty():  # several files of one name
        return dense_ids(lines, ["file_id", "line_no"], "line_id")
    # Lines are numbered without gaps within a file, so only files, one row each, need adding up.
    before = files.select("file_id", F.expr("sum(n) OVER (ORDER BY file_id) - n").alias("_before"))
    return lookup(lines, before, ["file_id"], "inner").withColumn("line_id", F.col("_before") + F.col("line_no")).drop("_before")


def run_results(store: Store, job: str) -> DataFrame:
    """Status and counters of the committed runs of a load job, one row per file."""
    log = store.read(C.RUN_LOG).where((F.col("record") == "close") & (F.col("job") == job))
    return log.select(*RUN_COLUMNS)


def new_job() -> str:
    return uuid.uuid4().hex


class LoadPlan:
    """A load of all given files computed without writing: what the store would hold after it.

    The line outcomes are planned on construction; ids, links and run records
    are numbered only when first asked for, since several reports need just
    the outcomes.
    """

    def __init__(self, files, lines, stored_returns, stored_errors, load_log, at):
        self.files = files  # files in load order with file_rank and logid
        self.lines = lines  # every line with its parse results, violations and outcome
        self._stored_returns = stored_returns
        self._stored_errors = stored_errors
        self._load_log = load_log
        self._at = at
        self._batch = None
        self._runs = None

    @cached_property
    def last_stored(self) -> int:
        """The largest id_declaracion before the load."""
        return int(self._stored_returns.agg(F.max("id_declaracion")).first()[0] or 0)

    def _numbered(self):
        if self._batch is None:
            max_err = int(self._stored_errors.agg(F.max("errorid")).first()[0] or 0)
            self._batch = number_batch(self.lines, self.files, self.last_stored, max_err, self._at, self._at)
            self.lines = self._batch.lines
        return self._batch

    @property
    def new_declarations(self) -> DataFrame:
        return self._numbered().declarations

    @property
    def new_errors(self) -> DataFrame:
        return self._numbered().errors

    @property
    def runs(self) -> DataFrame:
        """The closing record of each run, with file_id."""
        if self._runs is None:
            end = max(now(), self._at + dt.timedelta(microseconds=self.files.count()))
            self._runs = summarise_runs(self.lines, self.files, self._at, 1, end)
        return self._runs

    @property
    def declarations(self) -> DataFrame:
        """The store's declarations after the load."""
        return C.conform(self._stored_returns, C.DECLARATIONS).unionByName(
            C.conform(self.new_declarations, C.DECLARATIONS))

    @property
    def errors(self) -> DataFrame:
        return C.conform(self._stored_errors, C.ERRORS).unionByName(C.conform(self.new_errors, C.ERRORS))

    @property
    def log(self) -> DataFrame:
        return C.conform(self._load_log, C.RUN_LOG).unionByName(C.conform(self.runs, C.RUN_LOG))


def plan_load(
    files: DataFrame,
    lines: DataFrame,
    stored_returns: DataFrame,
    stored_errors: DataFrame,
    load_log: DataFrame,
    options: LoadOptions | None = None,
    at: dt.datetime | None = None,
) -> LoadPlan:
    """Load every file against the given store as one set-based computation.

    The result equals running the files one after another: runs get logids
    after the log's largest in arrival order, and each line sees the keys
    stored by the store and by all earlier lines.
    """
    options = options or LoadOptions()
    at = at or now()
    first_logid = int(load_log.agg(F.max("logid")).first()[0] or 0)
    ranked = rank_files(files).withColumn("logid", (F.lit(first_logid) + F.col("file_rank")).cast("bigint"))
    ranked = ranked.checkpoint(eager=True)
    prepared = staged(prepare_lines(readable_lines(lines, ranked), ranked, options.contract, options.scope,
                                    options.block_rows), "lines")
    classified = classify(prepared, stored_returns.select(C.RFC, C.YEAR))
    return LoadPlan(ranked, classified, stored_returns, stored_errors, load_log, at)
