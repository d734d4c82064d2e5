"""Validation rules of the load contract as one array expression per line.

Each rule is a ``CASE`` that yields a violation struct or null; the array of
all of them, nulls removed, lists a line's violations in contract order.
The first element is the line's principal error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renta import contract as C
from renta.functions.parsing import KEY_MISSING, KEY_NOT_INTEGER, plain_decimal_sql, q, trimmed_sql

VIOLATION = T.StructType(
    [
        T.StructField("nombrecampo", T.StringType()),
        T.StructField("codigoerror", T.StringType()),
        T.StructField("valorcampoproblematico", T.StringType()),
    ]
)


def _violation(cond: str, field: str, code: str, value: str) -> str:
    return (f"CASE WHEN {cond} THEN named_struct('nombrecampo', '{field}', 'codigoerror', '{code}', "
            f"'valorcampoproblematico', CAST(({value}) AS STRING)) END")


def _amount_rules(rule: C.ColumnRule, values: Mapping[str, str]) -> list[str]:
    """The sign rule of an amount and the cross-check that is made at it; ``values`` names the column of each amount."""
    tol = f"CAST('{C.TOLERANCE}' AS DECIMAL(4,2))"
    name, items, v = rule.name, [], q(values[rule.name])
    if rule.non_negative:
        items.append(_violation(f"{v} < 0", name, C.E_NEGATIVE, plain_decimal_sql(v)))
    if name == C.DIFFERENCE_CHECK[2]:
        it, td, up = (q(values[c]) for c in C.DIFFERENCE_CHECK)
        text = (f"concat('IT_AA:', {plain_decimal_sql(it)}, ',TD_AA:', {plain_decimal_sql(td)}, "
                f"',UPAPTU_C_AA:', {plain_decimal_sql(up)})")
        items.append(_violation(f"abs({it} - {td} - {up}) > {tol}", C.F_DIFFERENCE, C.E_DIFFERENCE, text))
    if name == C.SUM_CHECK_TOTAL:
        total = " + ".join(f"coalesce({q(values[p])}, CAST(0 AS {C.VALUE_TYPE}))" for p in C.SUM_CHECK_PARTS)
        text = f"concat('SumaInd:', {plain_decimal_sql(total)}, ',TOTES_C_AA:', {plain_decimal_sql(v)})"
        items.append(_violation(f"{v} IS NOT NULL AND abs(({total}) - {v}) > {tol}", C.F_SUM, C.E_SUM, text))
    return items


def stored_violations_sql(contract: Sequence[C.ColumnRule], other_year: str) -> str:
    """As ``violations_sql`` for a stored declaration, whose columns are typed and never unparseable.

    ``other_year`` names a boolean column: the declaration was loaded for
    another year than its own, which its values no longer show.
    """
    values, items = {c.name: c.name for c in contract}, []
    for rule in contract:
        name = rule.name
        if rule.required:
            items.append(_violation(f"{q(name)} IS NULL", name, C.E_REQUIRED, "NULL"))
        if rule.expects_load_year:
            items.append(_violation(q(other_year), name, C.E_UNEXPECTED, q(name)))
        if not rule.is_key:
            items += _amount_rules(rule, values)
        elif rule.non_negative:
            items.append(_violation(f"{q(name)} < 0", name, C.E_NEGATIVE, q(name)))
    return f"filter(array({', '.join(items)}), x -> x IS NOT NULL)"


def violations_sql(
    keys: Mapping[str, tuple[str, str, str]],
    values: Mapping[str, str],
    expected_year: str,
    contract: Sequence[C.ColumnRule] = C.CONTRACT,
) -> str:
    """SQL for all rule violations of a line, in contract order.

    ``keys`` maps each key column to the names of its (raw text, parsed value,
    parse state) columns; ``values`` maps each amount to the column holding its
    exact parsed value, already null when the column is pruned.  A null value
    skips every rule but the required one.
    """
    items: list[str] = []
    for rule in contract:
        name = rule.name
        if rule.is_key:
            raw, value, state = (q(x) for x in keys[name])
            if rule.required:
                items.append(_violation(f"{state} = '{KEY_MISSING}'", name, C.E_REQUIRED, raw))
            items.append(_violation(f"{state} = '{KEY_NOT_INTEGER}'", name, C.E_TYPE, trimmed_sql(raw)))
            if rule.expects_load_year:
                items.append(_violation(f"{value} <> {q(expected_year)}", name, C.E_UNEXPECTED, value))
            continue
        items += _amount_rules(rule, values)
    return f"filter(array({', '.join(items)}), x -> x IS NOT NULL)"


def description(field: Column, code: Column, value: Column) -> Column:
    """Human-readable text of a logged error."""
    return F.concat(
        F.lit("Rule "), code, F.lit(" failed on field "), field,
        F.when(value.isNotNull(), F.concat(F.lit(" (value "), value, F.lit(")"))).otherwise(F.lit("")),
        F.lit("."),
    )
