"""Reading headed CSV files by header name, and loading a folder of them."""

import datetime as dt

from pyspark.sql import functions as F

from renta import contract as C
from renta.plans.loading import load_csv_folder
from renta.sources.csv import read_files
from renta.sources.store import Store, scratch_root


def _write(folder, name, text):
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return path


def test_binding_quoting_and_long_rows(spark, tmp_path):
    # Made-up files: mixed-case reordered header with an unknown column, quoted fields, a blank-padded value.
    _write(tmp_path, "a.csv", 'EJERCICIO,Rfc_Anon,observaciones,IT_AA\n2014,1,"nota, con coma",  12.5\n'
                              '2014,2,"dice ""hola""\nen dos lineas",7\n')
    _write(tmp_path, "b.csv", "rfc_anon,ejercicio\n3,2015\n4,2015,extra\n")
    lines, headers = read_files(spark, str(tmp_path))
    rows = {(r["source_file"], r["line_no"]): r for r in lines.collect()}
    assert rows[("a.csv", 1)][C.RFC] == "1" and rows[("a.csv", 1)]["it_aa"] == "  12.5"
    assert rows[("a.csv", 2)][C.YEAR] == "2014" and rows[("a.csv", 2)]["td_aa"] is None
    bad = {r["source_file"]: r["malformed"] for r in headers.collect()}
    assert bad == {"a.csv": False, "b.csv": True}


def test_any_number_of_columns_and_empty_extra_fields(spark, tmp_path):
    # Made-up files: 105 columns, an extra field that is empty, and a quote inside an unquoted field.
    extra = [f"x{i}" for i in range(103)]
    _write(tmp_path, "wide.csv", ",".join(["rfc_anon", *extra, "ejercicio"]) + "\n" + ",".join(["1", *["0"] * 103, "2014"]) + "\n")
    _write(tmp_path, "extra.csv", "rfc_anon,ejercicio\n1,2014,,\n")
    _write(tmp_path, "quote.csv", 'rfc_anon,ejercicio\n5" tubo,2014\n')
    lines, headers = read_files(spark, str(tmp_path))
    rows = {r["source_file"]: (r[C.RFC], r[C.YEAR]) for r in lines.collect()}
    assert rows["wide.csv"] == ("1", "2014") and rows["quote.csv"] == ('5" tubo', "2014")
    assert {r["source_file"]: r["malformed"] for r in headers.collect()} == {
        "wide.csv": False, "extra.csv": True, "quote.csv": False}


def test_one_file_is_read_by_several_tasks_in_order(spark, tmp_path):
    _write(tmp_path, "long.csv", "rfc_anon,ejercicio\n" + "".join(f"{i},2014\n\n" for i in range(1, 20001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        lines, _ = read_files(spark, str(tmp_path))
        assert lines.where(F.col("line_no").cast("string") == F.col(C.RFC)).count() == lines.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_folder_load_fails_missing_and_malformed_files(spark, tmp_path):
    header = ",".join(C.CONTRACT_COLUMNS)
    amounts = ",".join(["100", "40", "60"] + [""] * (len(C.MEASURES) - 3))
    _write(tmp_path, "good.csv", f"{header}\n1,2014,{amounts}\n2,2014,{amounts}\n1,2014,{amounts}\n")
    _write(tmp_path, "long.csv", f"{header}\n5,2014,{amounts},sobra\n")
    manifest = spark.createDataFrame(
        [(1, "good.csv", 2014, dt.datetime(2020, 1, 1)), (2, "long.csv", 2014, dt.datetime(2020, 1, 2)),
         (3, "missing.csv", 2014, dt.datetime(2020, 1, 3))],
        "file_id bigint, source_file string, expected_year int, received_at timestamp_ntz",
    )
    store = Store(spark, scratch_root(spark, "csv-load"))
    runs = {r["file_id"]: r for r in load_csv_folder(store, manifest, str(tmp_path)).collect()}
    assert runs[1]["estadogeneral"] == C.RUN_DONE_WITH_ERRORS and runs[1]["registrosvalidoscargados"] == 2
    for failed in (2, 3):
        assert runs[failed]["estadogeneral"] == C.RUN_FAILED
        assert runs[failed]["totalregistrosarchivo"] == 0 and runs[failed]["registrosinvalidos"] == 0
    assert [r["logid"] for r in sorted(runs.values(), key=lambda r: r["file_id"])] == [1, 2, 3]
    decl = store.table(C.DECLARATIONS)
    assert decl.count() == 2 and decl.where(F.col(C.RFC) == 5).count() == 0
