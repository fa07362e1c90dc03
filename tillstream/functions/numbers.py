"""Numeric parsing and exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import MONEY, MONEY_TOTAL

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"[eE][+-]?[0-9]+"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *{pattern} *\z'"


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows `data_type`."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _INTEGER)} THEN try_cast({text} AS {data_type}) END"
    )


def parse_money(text: str) -> Column:
    """Parse a decimal and round it to cents, half away from zero. Return null if malformed or too large."""
    decimal_value = f"try_cast({text} AS {MONEY})"
    # Rescaling a decimal such as 1e-99999999 would stall the task, so check its magnitude first.
    magnitude = f"abs(try_cast({text} AS double))"
    return F.expr(f"""CASE WHEN {_full_match_sql(text, _DECIMAL)} THEN {decimal_value}
                 WHEN NOT {_full_match_sql(text, _DECIMAL + _EXPONENT)} THEN NULL
                 WHEN {magnitude} < 1e-3 THEN CAST(0 AS {MONEY})
                 WHEN {magnitude} < 1e17 THEN {decimal_value} END""")


def parse_as_type(text: str, data_type: str) -> Column:
    """Parse a string as one of the data types used in the bank's tables."""
    if data_type == "string":
        return F.expr(text)
    return parse_money(text) if data_type == MONEY else parse_integer(text, data_type)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_where(condition: Column, amount: str = "amount") -> Column:
    """Return the exact sum of the amounts in rows matching the condition, or 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, F.col(amount))))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns with SUM semantics: nulls are ignored, and the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is 0.

    Means are computed as `ratio(exact sum, count)` so that they do not depend on row order.
    """
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def signed_log(value: Column | str) -> Column:
    """Apply the asinh transform, which is logarithmic for large values of either sign and linear near 0."""
    return F.asinh(value)
