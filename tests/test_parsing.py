"""Key and amount parsing on hand-picked text, odd spellings included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from renta.functions.parsing import is_number_sql, parse_amount, parse_key

KEYS = [
    ("123", 123, "ok"), (" 123 ", 123, "ok"), ("123.0", 123, "ok"), ("1.23e2", 123, "ok"),
    ("123.5", None, "not_integer"), ("99999999999999999999", None, "not_integer"),
    ("9223372036854775807", 9223372036854775807, "ok"), ("9223372036854775808", None, "not_integer"),
    ("N/D", None, "missing"), ("ñandú", None, "missing"), ("NaN", None, "missing"), ("inf", None, "missing"),
    ("１２３", None, "missing"), ("12,5", None, "missing"), ("", None, "missing"), (None, None, "missing"),
    ("   ", None, "missing"), ("-7", -7, "ok"),
    ("\t123\r\n", 123, "ok"), ("\t \n", None, "missing"), ("0.99999999999999999999", None, "not_integer"),
    ("5." + "0" * 25, 5, "ok"), ("7.00000000000000000001", None, "not_integer"),
]

YEARS = [("2014", 2014, "ok"), ("2014.0", 2014, "ok"), ("2014.7", None, "not_integer"),
         (" 2015", 2015, "ok"), ("dos mil", None, "missing"), ("3000000000", None, "not_integer")]

AMOUNTS = [
    ("1234.56", Decimal("1234.56"), Decimal("1234.56"), "ok"),
    ("0", Decimal(0), Decimal(0), "ok"), ("-0", Decimal(0), Decimal(0), "ok"),
    ("1234.5600000001", Decimal("1234.5600000001"), Decimal("1234.56"), "ok"),
    ("0.00005", Decimal("0.00005"), Decimal("0.0001"), "ok"),
    ("-0.00005", Decimal("-0.00005"), Decimal("-0.0001"), "ok"),
    ("1.5E3", Decimal(1500), Decimal(1500), "ok"),
    (" 12.5 ", Decimal("12.5"), Decimal("12.5"), "ok"),
    ("\t12.5\n", Decimal("12.5"), Decimal("12.5"), "ok"),
    ("0.000000000049", Decimal(0), Decimal(0), "ok"),
    ("9999999999999999.99995", Decimal("9999999999999999.99995"), None, "overflow"),
    ("9999999999999999.9999", Decimal("9999999999999999.9999"), Decimal("9999999999999999.9999"), "ok"),
    ("123456789012345678", Decimal("123456789012345678"), None, "overflow"),
    ("1e25", None, None, "overflow"),
    ("abc", None, None, "unparseable"), ("NaN", None, None, "unparseable"), ("inf", None, None, "unparseable"),
    ("12,5", None, None, "unparseable"), ("１２", None, None, "unparseable"),
    ("texto libre, muy largo " * 20, None, None, "unparseable"),
]


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")


@pytest.mark.parametrize("cases,kind", [(KEYS, "bigint"), (YEARS, "int")])
def test_keys(spark, cases, kind):
    df = _frame(spark, [c[0] for c in cases])
    value, state = parse_key("raw", kind)
    got = {r["i"]: (r["v"], r["s"]) for r in df.select("i", value.alias("v"), state.alias("s")).collect()}
    for i, (_, v, s) in enumerate(cases):
        assert got[i] == (v, s), cases[i]


def test_amounts(spark):
    df = _frame(spark, [c[0] for c in AMOUNTS])
    value, stored, state = parse_amount("raw")
    got = {r["i"]: r for r in df.select("i", value.alias("v"), stored.alias("st"), state.alias("s")).collect()}
    for i, (_, v, st, s) in enumerate(AMOUNTS):
        r = got[i]
        assert r["s"] == s, AMOUNTS[i]
        assert (r["v"] is None and v is None) or r["v"] == v, AMOUNTS[i]
        assert (r["st"] is None and st is None) or r["st"] == st, AMOUNTS[i]


def test_null_amount_has_no_state(spark):
    df = spark.createDataFrame([(None,)], "raw string")
    _, _, state = parse_amount("raw")
    assert df.select(state.alias("s")).first()["s"] is None
    assert df.select(F.lit(1)).count() == 1


def test_numbers_are_told_with_the_white_space_around_them(spark):
    cases = {"12": True, " \t-1.5e3\r\n": True, "\x0b.5\x0c": True, "1 2": False, "": False, " ": False, "1,000": False, "\x011": False, "NaN": False, None: False}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, expected boolean")
    assert rows.selectExpr("text", "expected", f"{is_number_sql('text')} AS found").where("found <> expected").collect() == []


def test_plain_digits_and_longer_keys_give_the_same_integers(spark):
    texts = ["2015", "0002015", "2147483647", "2147483648", "99999999999999999999", "2015.0", " 2015 ", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    value, state = parse_key("text", "int")
    found = [tuple(r) for r in rows.orderBy("i").select(value, state).collect()]
    assert found == [(2015, "ok"), (2015, "ok"), (2147483647, "ok"), (None, "not_integer"), (None, "not_integer"),
                     (2015, "ok"), (2015, "ok"), (None, "missing")]
