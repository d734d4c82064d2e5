"""Versions and balances against plain loops over small random histories."""

import random
from decimal import Decimal

import pytest

from renta import contract as C
from renta.operators.analysis import filer_flow_by_year, loss_balances, tax_by_income_decile
from renta.operators.versions import declaration_versions

AMOUNTS = ", ".join(f"{m} decimal(20,4)" for m in C.MEASURES)


@pytest.mark.parametrize("task_rows", [1_000_000, 7])
def test_versions_follow_each_history(spark, task_rows):
    rng = random.Random(task_rows)

    def amounts():
        return tuple(rng.choice([None, Decimal(0), Decimal(1)]) if i in (0, 9) else None for i in range(len(C.MEASURES)))

    stored = [(i, rfc, 2014, C.PENDING, *amounts()) for i, rfc in enumerate((1, 2, 3), 1)]
    # Taxpayer 1 is on most lines, as a placeholder is.
    lines = [(i, 1 + i // 40, rng.choice([1, 1, 1, 1, 2, 4]), 2014, rng.random() < 0.1, rng.choice([0, 0, 2]), *amounts()) for i in range(10, 130)]
    got = declaration_versions(
        spark.createDataFrame(stored, f"id_declaracion bigint, rfc_anon bigint, ejercicio int, estadovalidacion string, {AMOUNTS}"),
        spark.createDataFrame(lines, "line_id bigint, file_rank bigint, k_rfc bigint, k_year int, rejected boolean, rule_errors int, "
                              + ", ".join(f"s_{m} decimal(20,4)" for m in C.MEASURES)), task_rows)
    expected = []
    for rfc in (1, 2, 3, 4):
        history = [(None, r[3], r[4:]) for r in stored if r[1] == rfc]
        history += [(r[0], C.INVALID if r[5] else C.VALID, r[6:]) for r in lines if r[2] == rfc and not r[4]]
        versions = [(line, status, now, before and sum(a != b for a, b in zip(now, before[2])))
                    for (line, status, now), before in zip(history, [None, *history]) if before is None or now != before[2]]
        expected += [(rfc, 2014, n, line, status, changed, n == len(versions), *now) for n, (line, status, now, changed) in enumerate(versions, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 40


def test_loss_balances_follow_the_years(spark):
    rng = random.Random(1)
    value = lambda: rng.choice([None, Decimal(-5), Decimal(0), Decimal(rng.randint(1, 90))])
    rows = [(rfc, year, value(), value()) for rfc in range(60) for year in rng.sample(range(2010, 2020), rng.randint(1, 8))]
    got = {(r[0], r[1]): tuple(r)[2:] for r in loss_balances(
        spark.createDataFrame(rows, "rfc_anon bigint, ejercicio int, pfe_c_aa decimal(20,4), pfea_aa decimal(20,4)")).collect()}
    assert len(got) == len(rows)
    closing = {}
    for rfc, year, declared, applied in sorted(rows, key=lambda r: r[:2]):
        opening, declared, applied = closing.get(rfc, 0), max(declared or 0, 0), max(applied or 0, 0)
        untraced = max(applied - opening, 0)
        closing[rfc] = opening + declared - applied + untraced
        assert got[rfc, year] == (opening, declared, applied, untraced, closing[rfc])


def test_filers_and_deciles_by_hand(spark):
    rows = [(i, rfc, year, Decimal(it) if it is not None else None) for i, (rfc, year, it) in enumerate([
        (1, 2010, 10), (1, 2011, 15), (1, 2013, 7), (2, 2011, None), (2, 2012, 4), (3, 2013, 9), (4, 2012, 0), (4, 2013, 3)], 1)]
    schema = "id_declaracion bigint, rfc_anon bigint, ejercicio int, it_aa decimal(20,4)"
    flow = {r[0]: tuple(r)[1:] for r in filer_flow_by_year(spark.createDataFrame(rows, schema)).collect()}
    assert flow == {2010: (1, 1, 0, 0, 0, None, None, None), 2011: (2, 1, 1, 0, 0, 15, 10, 0.5),
                    2012: (2, 1, 1, 0, 1, None, None, None), 2013: (3, 1, 1, 1, 1, 3, 0, None)}
    facts = spark.createDataFrame([(i, 2014, Decimal(i // 2), None, Decimal(1)) for i in range(1, 24)] + [(90, 2015, Decimal(0), None, None), (91, 2015, None, None, None)],
                                  "id_declaracion bigint, ejercicio int, it_aa decimal(20,4), rfis_c_aa decimal(20,4), isreje_c_aa decimal(20,4)")
    deciles = sorted(map(tuple, tax_by_income_decile(facts).collect()))
    assert [r[2] for r in deciles] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2, 1]
    assert deciles[0] == (2014, 1, 3, 0, 1, 2, None, 3, 1.5) and deciles[-1] == (2015, 1, 1, 0, 0, 0, None, None, None)
