"""Edge cases of a load, each on a few hand-built lines."""

from decimal import Decimal

from pyspark.sql import functions as F

from renta import contract as C
from renta.operators import warehouse as W
from renta.operators.load import BLOCK_SCOPE
from renta.plans.loading import LoadOptions, plan_load
from tests.helpers import empty_store, files, line, lines


def _load(spark, file_rows, line_rows, store=None, **options):
    decl, err, log = store or empty_store(spark)
    return plan_load(files(spark, file_rows), lines(spark, line_rows), decl, err, log, LoadOptions(**options))


def _outcomes(plan):
    return {r["line_id"]: r["outcome"] for r in plan.lines.select("line_id", "outcome").collect()}


def _codes(plan):
    out = {}
    for r in plan.new_errors.orderBy("errorid").collect():
        out.setdefault(r["line_id"], []).append(r["codigoerror"])
    return out


def _good(i, file_id=1, rfc=None, year="2014", **extra):
    amounts = {"it_aa": "100", "td_aa": "40", "upaptu_c_aa": "60"}
    amounts.update(extra)
    return line(i, file_id, rfc or str(1000 + i), year, **amounts)


def test_pruned_column_disables_its_rule(spark):
    # td_aa is zero on every line, so it is pruned: the difference check is skipped.
    plan = _load(spark, [(1, 2014)], [line(1, 1, "1", "2014", it_aa="100", td_aa="0", upaptu_c_aa="1"),
                                      line(2, 1, "2", "2014", it_aa="5", td_aa="0.00", upaptu_c_aa="5")])
    assert _outcomes(plan) == {1: "valid", 2: "valid"}
    stored = {r["line_id"]: r["td_aa"] for r in plan.new_declarations.collect()}
    assert stored == {1: None, 2: None}


def test_block_scope_prunes_per_block(spark):
    rows = [_good(i, ptu_aa=v) for i, v in zip(range(1, 5), ["0", "0", "0", "5"])]
    plan = _load(spark, [(1, 2014)], rows, scope=BLOCK_SCOPE, block_rows=2)
    got = {r["line_id"]: r["ptu_aa"] for r in plan.new_declarations.collect()}
    assert got == {1: None, 2: None, 3: Decimal(0), 4: Decimal(5)}
    whole = _load(spark, [(1, 2014)], rows)
    assert {r["line_id"]: r["ptu_aa"] for r in whole.new_declarations.collect()} == {
        1: Decimal(0), 2: Decimal(0), 3: Decimal(0), 4: Decimal(5)}


def test_header_case_order_extra_and_missing(spark):
    header = "EJERCICIO,Rfc_Anon,OBSERVACIONES,IT_AA,UPAPTU_C_AA"
    plan = _load(spark, [(1, 2014, header)], [line(1, 1, "7", "2014", it_aa="100", upaptu_c_aa="100", td_aa="3")])
    # td_aa is not in the header, so its text is ignored and the cross-check skipped.
    assert _outcomes(plan) == {1: "valid"}
    assert plan.new_declarations.first()["td_aa"] is None


def test_text_key_is_required_then_rejected(spark):
    plan = _load(spark, [(1, 2014)], [_good(1, rfc="abc"), _good(2)])
    assert _outcomes(plan)[1] == "rejected"
    assert _codes(plan)[1] == [C.E_REQUIRED, C.E_INSERT_INVALID]


def test_incentive_sum(spark):
    rows = [
        _good(1, totes_c_aa="5"),  # four null parts, total 5
        _good(2, estec_aa="5"),  # null total
        _good(3, estec_aa="2", escine_aa="3", totes_c_aa="5.01"),  # exactly on the tolerance
        _good(4, estec_aa="0", totes_c_aa="-5"),  # sign error, then the sum error
    ]
    plan = _load(spark, [(1, 2014)], rows)
    codes = _codes(plan)
    assert codes[1] == [C.E_SUM]
    assert 2 not in codes and 3 not in codes
    assert codes[4] == [C.E_NEGATIVE, C.E_SUM]
    w = W.rebuild(plan.declarations, plan.errors)
    dropped = {r["id_declaracion"] for r in W.dropped_from_fact(w).collect()}
    ids = {r["line_id"]: r["id_declaracion"] for r in plan.new_declarations.collect()}
    assert dropped == {ids[4]}


def test_signed_amount_and_rounding_after_validation(spark):
    plan = _load(spark, [(1, 2014)], [_good(1, rfis_c_aa="-1"), _good(2, ptu_aa="-0.00001"), _good(3, ptu_aa="7")])
    assert _outcomes(plan) == {1: "valid", 2: "invalid", 3: "valid"}
    stored = {r["line_id"]: r["ptu_aa"] for r in plan.new_declarations.collect()}
    assert stored[2] == Decimal(0)


def test_difference_tolerance_is_exact(spark):
    rows = [_good(1, upaptu_c_aa="60.01"), _good(2, upaptu_c_aa="60.02"), _good(3, td_aa="abc", upaptu_c_aa="99")]
    plan = _load(spark, [(1, 2014)], rows)
    assert _outcomes(plan) == {1: "valid", 2: "invalid", 3: "valid"}


def test_first_row_owns_its_key_across_files(spark):
    # A 2015 line in the 2014 file is stored invalid and blocks the 2015 file's line.
    plan = _load(spark, [(1, 2014), (2, 2015)], [_good(1, rfc="5", year="2015"), _good(2, file_id=2, rfc="5", year="2015")])
    assert _outcomes(plan) == {1: "invalid", 2: "duplicate"}
    assert _codes(plan)[1] == [C.E_UNEXPECTED]


def test_reload_stores_nothing(spark):
    rows = [_good(1), _good(2, ptu_aa="-1"), line(3, 1, None, "2014", it_aa="1")]
    first = _load(spark, [(1, 2014)], rows)
    decl = first.declarations
    again = plan_load(files(spark, [(2, 2014)]), lines(spark, [dict(r, line_id=r["line_id"] + 10, file_id=2) for r in rows]),
                      decl, first.errors, first.log)
    assert set(_outcomes(again).values()) == {"duplicate", "rejected"}
    assert again.new_declarations.count() == 0
    run = again.runs.first()
    assert run["registrosvalidoscargados"] == 0 and run["registrosinvalidos"] == 3
    assert again.new_errors.where(F.col("id_declaracion_fk").isNotNull()).count() == 0


def test_invalid_owner_adopts_earlier_rejected_errors(spark):
    # An overflowing valid line, then a line of the same key breaking the difference check.
    rows = [_good(1, rfc="9", it_aa="1e16", upaptu_c_aa="9999999999999960"), _good(2, rfc="9", upaptu_c_aa="61"),
            _good(3, rfc="9", ptu_aa="-2")]
    plan = _load(spark, [(1, 2014)], rows)
    assert _outcomes(plan) == {1: "rejected", 2: "invalid", 3: "duplicate"}
    errs = plan.new_errors.orderBy("errorid").collect()
    decl_id = plan.new_declarations.first()["id_declaracion"]
    assert [(e["line_id"], e["codigoerror"], e["id_declaracion_fk"]) for e in errs] == [
        (1, C.E_INSERT, decl_id), (2, C.E_DIFFERENCE, decl_id), (3, C.E_NEGATIVE, None)]
    w = W.rebuild(plan.declarations, plan.errors)
    assert W.dropped_from_fact(w).first()["codigo_error_principal"] == C.E_INSERT


def test_fractional_year_and_large_values(spark):
    rows = [_good(1, year="2014.0"), _good(2, year="2014.7"),
            line(3, 1, "9007199254740993", "2014", it_aa="1234567890123456.7891")]
    plan = _load(spark, [(1, 2014)], rows)
    assert _outcomes(plan) == {1: "valid", 2: "rejected", 3: "valid"}
    assert _codes(plan)[2] == [C.E_TYPE, C.E_INSERT_INVALID]
    big = plan.new_declarations.where(F.col("line_id") == 3).first()
    assert big[C.RFC] == 9007199254740993 and big["it_aa"] == Decimal("1234567890123456.7891")


def test_header_only_file_completes_with_zero_counts(spark):
    plan = _load(spark, [(1, 2014), (2, 2015)], [_good(1)])
    runs = {r["file_id"]: r for r in plan.runs.collect()}
    assert runs[2]["estadogeneral"] == C.RUN_DONE and runs[2]["totalregistrosarchivo"] == 0
    assert runs[1]["logid"] == 1 and runs[2]["logid"] == 2


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [_good(i, rfc=str(i % 37), ptu_aa=str(-(i % 3))) for i in range(1, 400)]
    base = _load(spark, [(1, 2014)], rows)
    expect = sorted((r["line_id"], r["id_declaracion"]) for r in base.new_declarations.collect())
    errs = sorted((r["line_id"], r["errorid"]) for r in base.new_errors.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = plan_load(files(spark, [(1, 2014)]), lines(spark, rows).repartition(7), *empty_store(spark))
        assert sorted((r["line_id"], r["id_declaracion"]) for r in other.new_declarations.collect()) == expect
        assert sorted((r["line_id"], r["errorid"]) for r in other.new_errors.collect()) == errs
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Brute force: ids follow line order among stored lines, errors follow line then rule order.
    assert [i for _, i in expect] == list(range(1, len(expect) + 1))
    assert [i for _, i in errs] == list(range(1, len(errs) + 1))


def test_rows_in_balance_outcomes(spark):
    rows = [_good(i, rfc=str(i % 5), ptu_aa=str(i % 2 - 1)) for i in range(1, 60)] + [_good(99, rfc=None)]
    plan = _load(spark, [(1, 2014)], rows)
    run = plan.runs.first()
    counts = plan.lines.groupBy("outcome").count().collect()
    assert sum(r["count"] for r in counts) == run["totalregistrosarchivo"] == 60
    valid = sum(r["count"] for r in counts if r["outcome"] == "valid")
    assert run["registrosvalidoscargados"] == valid and run["registrosinvalidos"] == 60 - valid
