"""Expressions that turn raw text into keys and exact amounts.

Everything here is a built-in Spark SQL expression, so parsing stays inside
whole-stage code generation and no Python runs per row.  The builders return
SQL text: a load applies the same few expressions to dozens of columns, and a
projection of SQL text is planned in one call rather than one call per node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from renta import contract as C

# Text that counts as an empty value when deciding whether a column is unused
# (the usual spreadsheet and dataframe spellings of "not available").
NULL_TOKENS = (
    "NA", "N/A", "n/a", "#NA", "#N/A", "<NA>", "NULL", "null",
    "NaN", "-NaN", "nan", "-nan", "None",
)

# A number: optional sign, ASCII digits with an optional fraction, optional
# exponent.  Words, NaN, infinities, thousands separators and non-ASCII digits
# do not match.
NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_SPACE = "[ \\\\t\\\\n\\\\r\\\\x0B\\\\f]*"
_SPACED_NUMBER = f"^{_SPACE}{NUMBER_PATTERN[1:-1]}{_SPACE}\\\\z"

KEY_OK = "ok"
KEY_MISSING = "missing"
KEY_NOT_INTEGER = "not_integer"

AMOUNT_OK = "ok"
AMOUNT_UNPARSEABLE = "unparseable"
AMOUNT_OVERFLOW = "overflow"

INT_RANGES = {
    "bigint": (-(2**63), 2**63 - 1),
    "int": (-(2**31), 2**31 - 1),
}

_TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)
# Limits as decimals of just their own width: comparing with a wider literal
# would make Spark coerce both sides to scale 0 and round the amount first.
STORAGE_LIMIT_SQL = f"CAST('{C.STORAGE_LIMIT}' AS DECIMAL({len(str(C.STORAGE_LIMIT))},0))"
VALUE_LIMIT_SQL = f"CAST('{C.VALUE_LIMIT}' AS DECIMAL({len(str(C.VALUE_LIMIT))},0))"


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return f"`{name}`"


def trimmed_sql(column_sql: str) -> str:
    """The text without white space (blanks, tabs, line and page breaks) around it."""
    return rf"trim(BOTH ' \t\n\r\u000B\u000C' FROM {column_sql})"


def blank_sql(col: str) -> str:
    """True for null, empty-after-trim or a not-available token."""
    c = q(col)
    # Text that sorts before '!' is empty or starts with white space: no other needs trimming.
    return f"({c} IS NULL OR ({c} < '!' AND {trimmed_sql(c)} = '') OR {c} IN ({_TOKENS_SQL}))"


def number_text_sql(col: str) -> str:
    """The trimmed text when it is a well-formed number, else null."""
    c = q(col)
    return f"CASE WHEN {trimmed_sql(c)} RLIKE '{NUMBER_PATTERN}' THEN {trimmed_sql(c)} END"


def is_number_sql(col: str) -> str:
    """True when the text, white space around it aside, is a well-formed number.

    Such text can be cast as it is, since casts to decimal ignore that white space.
    """
    return f"coalesce({q(col)} RLIKE '{_SPACED_NUMBER}', false)"


def wide_decimal_sql(text_sql: str, scale: int = 10) -> str:
    return f"TRY_CAST(({text_sql}) AS DECIMAL(38,{scale}))"


def nonzero_sql(col: str) -> str:
    """A well-formed number other than zero (numbers too large to hold count as non-zero)."""
    return f"({is_number_sql(col)} AND coalesce({wide_decimal_sql(q(col))} <> 0, true))"


def key_sql(col: str, storage_type: str) -> tuple[str, str]:
    """SQL for (parsed integer, parse state) of a key column.

    ``'123.0'`` and ``' 123 '`` give 123 and ``ok``; a fractional or
    out-of-range number gives null and ``not_integer``; null or unparseable
    text gives null and ``missing``.  A fraction written out is tested on the
    text, however small; 18 decimals are kept for numbers with an exponent.  A number with more than 20 integer digits is out of range for both types.
    """
    lo, hi = INT_RANGES[storage_type]
    text = number_text_sql(col)
    wide = wide_decimal_sql(text, 18)
    ok = (f"({wide} IS NOT NULL AND {wide} % 1 = 0 AND NOT ({text}) RLIKE '[.]0*[1-9][0-9]*$' "
          f"AND {wide} BETWEEN CAST('{lo}' AS DECIMAL(20,0)) AND CAST('{hi}' AS DECIMAL(20,0)))")
    # Most keys are plain digits, which need none of the exact arithmetic.
    plain = f"length({q(col)}) BETWEEN 1 AND {len(str(hi)) - 1} AND NOT {q(col)} RLIKE '[^0-9]'"
    value = (f"CASE WHEN {plain} THEN CAST({q(col)} AS {storage_type}) "
             f"WHEN {ok} THEN CAST(CAST({wide} AS DECIMAL(38,0)) AS {storage_type}) END")
    state = (f"CASE WHEN {plain} THEN '{KEY_OK}' WHEN ({text}) IS NULL THEN '{KEY_MISSING}' WHEN {ok} THEN '{KEY_OK}' "
             f"ELSE '{KEY_NOT_INTEGER}' END")
    return value, state


def amount_sql(is_number_col: str, wide_col: str) -> tuple[str, str, str]:
    """SQL for (value, stored, overflow) from whether an amount has a number text, and its decimal(38,10).

    ``value`` is the number rounded half away from zero to 10 decimals (null
    from 10^20 in magnitude); ``stored`` is it rounded to 4 decimals, null when
    that reaches 10^16 (``overflow``).  A well-formed number too large for
    decimal(38,10) overflows.
    """
    number, w = q(is_number_col), q(wide_col)
    fits = f"(abs(round({w}, 4)) < {STORAGE_LIMIT_SQL})"
    overflow = f"({number} AND NOT coalesce({fits}, false))"
    value = f"CAST(CASE WHEN abs({w}) < {VALUE_LIMIT_SQL} THEN {w} END AS {C.VALUE_TYPE})"
    stored = f"CAST(CASE WHEN {fits} THEN round({w}, 4) END AS {C.AMOUNT_TYPE})"
    return value, stored, overflow


def parse_key(col: str, storage_type: str) -> tuple[Column, Column]:
    value, state = key_sql(col, storage_type)
    return F.expr(value), F.expr(state)


def parse_amount(col: str) -> tuple[Column, Column, Column]:
    """(value, stored, state) of an amount column; the state is null when the text is null."""
    text = number_text_sql(col)
    wide = wide_decimal_sql(text)
    overflow = f"(({text}) IS NOT NULL AND ({wide} IS NULL OR abs(round({wide}, 4)) >= {STORAGE_LIMIT_SQL}))"
    value = f"CAST(CASE WHEN abs({wide}) < {VALUE_LIMIT_SQL} THEN {wide} END AS {C.VALUE_TYPE})"
    stored = f"CAST(CASE WHEN NOT {overflow} THEN round({wide}, 4) END AS {C.AMOUNT_TYPE})"
    state = (f"CASE WHEN {q(col)} IS NULL THEN NULL WHEN ({text}) IS NULL THEN '{AMOUNT_UNPARSEABLE}' "
             f"WHEN {overflow} THEN '{AMOUNT_OVERFLOW}' ELSE '{AMOUNT_OK}' END")
    return F.expr(value), F.expr(stored), F.expr(state)


def plain_decimal_sql(expr: str) -> str:
    """Render a decimal without trailing fractional zeros: 1234.5600 -> 1234.56."""
    s = f"CAST(({expr}) AS STRING)"
    return (f"CASE WHEN {s} LIKE '%.%' THEN regexp_replace(regexp_replace({s}, '0+$', ''), '[.]$', '') "
            f"ELSE {s} END")
