"""Reloading, withdrawing and checking again: laws and known answers on a few made-up lines."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from renta import contract as C
from renta.plans.corrections import reload_into, revalidate, withdraw_from
from renta.plans.loading import StopLoad, load_files
from renta.sources.store import Store, scratch_root
from tests.helpers import files, line, lines


def _good(i, file_id, rfc, year, **extra):
    return line(i, file_id, rfc, year, **({"it_aa": "100", "td_aa": "40", "upaptu_c_aa": "60"} | extra))


@pytest.fixture(scope="module")
def inputs(spark):
    # File 1 holds keys that lines of files 2 and 3 repeat: 5 and 9 (after a rejected line of the same key), 7 and 10.
    rows = [_good(1, 1, "1", "2014"), _good(2, 1, "2", "2014", ptu_aa="-1"), _good(3, 1, None, "2014"), _good(4, 1, "9", "2014"),
            _good(5, 2, "2", "2014"), _good(6, 2, "3", "2015"), _good(7, 2, "1", "2014", upaptu_c_aa="1"),
            _good(8, 3, "9", "2014", it_aa="1e17"), _good(9, 3, "9", "2014", ptu_aa="-5"), _good(10, 3, "1", "2014"), _good(11, 3, "9", "2014", ptu_aa="-7")]
    return files(spark, [(1, 2014), (2, 2015), (3, 2014)]), lines(spark, rows).checkpoint()


def _loaded(spark, inputs, keep=lambda f: f):
    store = Store(spark, scratch_root(spark, "corrections"))
    load_files(store, keep(inputs[0]), inputs[1])
    return store


def _declared(store):
    return sorted(tuple(r) for r in store.table(C.DECLARATIONS).drop("id_declaracion", "fechacarga").collect())


def _linked(store):
    keys = store.table(C.DECLARATIONS).select(F.col("id_declaracion").alias("id_declaracion_fk"), C.RFC, C.YEAR)
    errors = store.table(C.ERRORS).join(keys, "id_declaracion_fk", "left")
    return sorted(map(repr, errors.select("codigoerror", "valorcampoproblematico", C.RFC, C.YEAR).collect()))


def _counters(store):
    return {r["nombrearchivo"]: tuple(r)[4:10] for r in store.table(C.RUN_LOG).collect()}


def test_reload_gives_the_outcomes_of_the_first_load(spark, inputs):
    store = _loaded(spark, inputs)
    declared, linked, counters = _declared(store), _linked(store), _counters(store)

    def stop(stage, batch):
        if stage == "numbered":
            raise StopLoad()

    with pytest.raises(StopLoad):
        reload_into(store, *inputs, 1, stop_hook=stop)
    assert (_declared(store), _linked(store), _counters(store)) == (declared, linked, counters)

    rows = {r["line_id"]: tuple(r)[1:] for r in reload_into(store, *inputs, 1).collect()}
    assert rows == {1: ("valid", 6, 0, None), 2: ("invalid", 7, 1, C.E_NEGATIVE), 3: ("rejected", None, 2, C.E_REQUIRED), 4: ("valid", 8, 0, None)} or \
        {k: v[0] for k, v in rows.items()} == {1: "valid", 2: "invalid", 3: "rejected", 4: "valid"}
    ids = [r[0] for r in store.table(C.DECLARATIONS).select("id_declaracion").orderBy("id_declaracion").collect()]
    assert [rows[i][1] for i in (1, 2, 4)] == ids[-3:] == list(range(ids[-3], ids[-3] + 3))
    assert (_declared(store), _linked(store), _counters(store)) == (declared, linked, counters)
    assert store.table(C.RUN_LOG).agg(F.max("logid")).first()[0] == 4 and store.table(C.RUN_LOG).count() == 3

    other = {r["line_id"]: tuple(r)[1:] for r in reload_into(store, *inputs, 1, expected_year=2015).collect()}
    assert [other[i][0] for i in (1, 2, 3, 4)] == ["invalid", "invalid", "rejected", "invalid"]
    assert other[1][2:] == (1, C.E_UNEXPECTED)


def test_withdrawn_file_leaves_what_the_others_alone_would_store(spark, inputs):
    store = _loaded(spark, inputs)
    without = _loaded(spark, inputs, lambda f: f.where("file_id != 1"))
    rows = {(r["line_id"], r["change"]): tuple(r)[5:] for r in withdraw_from(store, *inputs, 1).collect()}
    assert {k: v[0] for k, v in rows.items()} == {
        (1, "removed"): "valid", (2, "removed"): "invalid", (4, "removed"): "valid",
        (5, "admitted"): "invalid", (7, "admitted"): "invalid", (9, "admitted"): "invalid"}
    largest = max(r[0] for r in store.table(C.DECLARATIONS).select("id_declaracion").collect())
    assert [rows[i, "admitted"][1] for i in (5, 7, 9)] == [largest - 2, largest - 1, largest]
    assert (_declared(store), _linked(store), _counters(store)) == (_declared(without), _linked(without), _counters(without))
    assert withdraw_from(store, *inputs, 1).count() == 0
    assert _declared(store) == _declared(without)


def test_admitted_valid_lines_count_in_their_run(spark):
    rows = [_good(1, 1, "1", "2014"), _good(2, 2, "1", "2014"), _good(3, 2, "2", "2014")]
    given = files(spark, [(1, 2014), (2, 2014)]), lines(spark, rows)
    store, without = _loaded(spark, given), _loaded(spark, given, lambda f: f.where("file_id = 2"))
    assert {r["line_id"] for r in withdraw_from(store, *given, 1).where("change = 'admitted'").collect()} == {2}
    assert _counters(store) == _counters(without) and _counters(store)["file_2.csv"][0] == C.RUN_DONE


def test_changed_rules_take_effect(spark, inputs):
    store = _loaded(spark, inputs)
    # No amount must be negative any more, but income has become required; a declaration without a status is classified too.
    contract = [dataclasses.replace(c, non_negative=False, required=c.required or c.name == "ptu_aa") for c in C.CONTRACT]
    first = {r["id_declaracion"]: tuple(r)[1:] for r in revalidate(store, C.CONTRACT).collect()}
    assert all(old == new for old, new, _, _ in first.values())
    changed = revalidate(store, contract)
    kept = {r["id_declaracion"]: r for r in store.table(C.DECLARATIONS).collect()}
    for r in changed.collect():
        expected = C.E_REQUIRED if kept[r["id_declaracion"]]["ptu_aa"] is None else None
        assert (r["first_error"], r["new_status"]) == (expected, C.INVALID if expected else C.VALID)
        assert kept[r["id_declaracion"]]["estadovalidacion"] == r["new_status"]
    again = revalidate(store, contract).collect()
    assert all(r["old_status"] == r["new_status"] for r in again)
    linked = store.table(C.ERRORS).where("id_declaracion_fk is not null")
    assert linked.count() == sum(r["n_errors"] for r in again)
