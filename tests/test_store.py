"""The Parquet store: commit protocol, resume, purge, cascade delete and warehouse swaps."""

import pytest
from pyspark.sql import functions as F

from renta import contract as C
from renta.operators import warehouse as W
from renta.plans.loading import LoadOptions, StopLoad, load_files, new_job, plan_load
from renta.plans.store_jobs import cascade_delete_in, rebuild_into, write_quarantine
from renta.sources.store import Store, scratch_root
from tests.helpers import empty_store, files, line, lines


def _good(i, file_id, rfc, year, **extra):
    amounts = {"it_aa": "100", "td_aa": "40", "upaptu_c_aa": "60"}
    amounts.update(extra)
    return line(i, file_id, rfc, year, **amounts)


@pytest.fixture()
def inputs(spark):
    f = files(spark, [(1, 2014), (2, 2015), (3, 2015)])
    rows = [_good(1, 1, "1", "2014"), _good(2, 1, "2", "2014", ptu_aa="-1"), _good(3, 1, None, "2014"),
            _good(4, 2, "1", "2015"), _good(5, 2, "2", "2014"), _good(6, 2, "3", "2015", upaptu_c_aa="1"),
            _good(7, 3, "3", "2015"), _good(8, 3, "4", "2015")]
    return f, lines(spark, rows)


def _empty_store(spark, name="t"):
    return Store(spark, scratch_root(spark, name))


def _snapshot(store):
    # Run ids may differ after a resume: the abandoned run keeps its own logid.
    decl = sorted(tuple(r) for r in store.table(C.DECLARATIONS).drop("fechacarga").collect())
    errs = sorted(tuple(r) for r in store.table(C.ERRORS).drop("fechahoraerror", "descripcionerror", "logid_fk").collect())
    return decl, errs


def test_store_load_equals_planned_load(spark, inputs):
    f, ln = inputs
    store = _empty_store(spark)
    runs = {r["file_id"]: r for r in load_files(store, f, ln).collect()}
    plan = plan_load(f, ln, *empty_store(spark))
    planned = {r["file_id"]: r for r in plan.runs.collect()}
    for k in planned:
        assert runs[k]["registrosvalidoscargados"] == planned[k]["registrosvalidoscargados"]
        assert runs[k]["logid"] == planned[k]["logid"]
    assert store.table(C.DECLARATIONS).count() == plan.new_declarations.count()
    log = {r["logid"]: r for r in store.table(C.RUN_LOG).collect()}
    assert all(r["estadogeneral"].startswith("Completado") for r in log.values())
    assert all(r["fechahorainicio"] <= r["fechahorafin"] for r in log.values())


def test_resume_after_stop_equals_uninterrupted(spark, inputs):
    f, ln = inputs
    options = LoadOptions(files_per_batch=1)
    clean = _empty_store(spark, "clean")
    load_files(clean, f, ln, options)

    def stop(stage, batch):
        if stage == "numbered" and batch == 2:
            raise StopLoad()

    resumed = _empty_store(spark, "resumed")
    job = new_job()
    with pytest.raises(StopLoad):
        load_files(resumed, f, ln, options, job=job, stop_hook=stop)
    # The stopped run is open in the log, and none of its rows are visible.
    assert resumed.table(C.RUN_LOG).where(F.col("estadogeneral") == C.RUN_STARTED).count() == 1
    assert resumed.table(C.DECLARATIONS).count() == 2
    final = load_files(resumed, f, ln, options, job=job)
    assert final.count() == 3
    assert _snapshot(resumed) == _snapshot(clean)
    statuses = [r["estadogeneral"] for r in resumed.table(C.RUN_LOG).collect()]
    assert statuses.count(C.RUN_FAILED) == 1 and C.RUN_STARTED not in statuses


def test_reload_of_same_files_stores_nothing(spark, inputs):
    f, ln = inputs
    store = _empty_store(spark)
    load_files(store, f, ln)
    before = store.table(C.DECLARATIONS).count()
    again = load_files(store, f, ln).collect()
    assert store.table(C.DECLARATIONS).count() == before
    assert all(r["registrosvalidoscargados"] == 0 for r in again)
    assert all(r["registrosinvalidos"] == r["totalregistrosarchivo"] for r in again)


def test_purge_restarts_ids(spark, inputs):
    f, ln = inputs
    store = _empty_store(spark)
    load_files(store, f, ln)
    rebuild_into(store)
    store.purge()
    for t in C.PURGE_ORDER:
        assert store.read(t).count() == 0
    runs = load_files(store, f, ln).orderBy("logid").collect()
    assert [r["logid"] for r in runs] == [1, 2, 3]
    assert store.table(C.DECLARATIONS).agg(F.min("id_declaracion")).first()[0] == 1
    assert store.table(C.ERRORS).agg(F.min("errorid")).first()[0] == 1


def test_cascade_delete_laws(spark, inputs):
    f, ln = inputs
    store = _empty_store(spark)
    load_files(store, f, ln)
    errs = store.table(C.ERRORS).collect()
    runs = spark.createDataFrame([(2,)], "logid bigint")
    decl_id = [r["id_declaracion_fk"] for r in errs if r["id_declaracion_fk"] is not None][0]
    decls = spark.createDataFrame([(decl_id,)], "id_declaracion bigint")
    expected = {r["errorid"] for r in errs if r["logid_fk"] != 2 and r["id_declaracion_fk"] != decl_id}
    cascade_delete_in(store, runs)
    cascade_delete_in(store, None, decls)
    assert {r["errorid"] for r in store.table(C.ERRORS).collect()} == expected
    assert store.table(C.RUN_LOG).where("logid = 2").count() == 0
    assert store.table(C.DECLARATIONS).where(F.col("id_declaracion") == decl_id).count() == 0
    kept = {r["errorid"] for r in store.table(C.ERRORS).collect()}
    cascade_delete_in(store, spark.createDataFrame([], "logid bigint"))
    assert {r["errorid"] for r in store.table(C.ERRORS).collect()} == kept


def test_deleted_run_errors_make_invalid_rows_other(spark, inputs):
    f, ln = inputs
    store = _empty_store(spark)
    load_files(store, f, ln)
    invalid = store.table(C.DECLARATIONS).where(F.col("estadovalidacion") == C.INVALID).count()
    cascade_delete_in(store, store.table(C.RUN_LOG).select("logid"))
    rebuilt = rebuild_into(store)
    assert rebuilt.fact.where(F.col("calidad_key") == C.OTHER_QUALITY_KEY).count() == invalid


def test_failed_rebuild_keeps_previous_warehouse(spark, inputs):
    f, ln = inputs
    store = _empty_store(spark)
    load_files(store, f, ln)
    rebuild_into(store)
    before = sorted(tuple(r) for r in store.table(C.FACT).collect())
    broken = W.rebuild(store.table(C.DECLARATIONS), store.table(C.ERRORS))
    bad_fact = broken.fact.withColumn("declaracion_key", F.raise_error(F.lit("write failed")))
    with pytest.raises(Exception):
        store.replace({C.DIM_TAXPAYER: broken.dim_taxpayer, C.DIM_TIME: broken.dim_time,
                       C.DIM_QUALITY: broken.dim_quality, C.FACT: bad_fact})
    assert sorted(tuple(r) for r in store.table(C.FACT).collect()) == before


def test_quarantine_keeps_raw_columns_per_run(spark):
    # Made-up lines: a missing key, a fractional key and a good one.
    ln = lines(spark, [line(1, 1, None, "2014", it_aa=" 7,5 "), line(2, 1, "12.5", "2014"), line(3, 1, "3", "2014")])
    plan = plan_load(files(spark, [(1, 2014)]), ln, *empty_store(spark))
    folder = scratch_root(spark, "quarantine")
    write_quarantine(plan.lines, folder)
    kept = {r["line_id"]: r for r in spark.read.parquet(f"{folder}/logid=1").collect()}
    assert {k: r["reason"] for k, r in kept.items()} == {1: "missing_key", 2: "non_integer_key"}
    assert kept[1]["it_aa"] == " 7,5 " and kept[1][C.RFC] is None and kept[2][C.RFC] == "12.5"
