"""Strict number parsing and exact percent changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

from quotelake.functions.columns import ColumnOrName, column

# Smallest magnitudes that overflow Gold's decimal(20,8) amounts and decimal(10,4) changes.
AMOUNT_LIMIT = 1e12
CHANGE_LIMIT = 1_000_000

_NUMBER_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation as a double; return null otherwise.

    Spark's cast alone would also accept ``3d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    text = column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer literal; return null otherwise."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts as decimal(38,8) to avoid overflow on large row counts."""
    return F.sum(column(amount).cast("decimal(28,8)"))


def pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute ``(current - previous) / previous * 100`` as decimal(30,4), or null if ``previous`` is 0.

    The result is the exact quotient rounded half away from zero. Plain decimal division rounds
    to its own scale first, which can cause double-rounding errors, so the change is computed in
    whole steps of 0.0001 percent. Integer division is fast but limited to 64 bits; for larger
    quotients the remainder is subtracted to make the decimal division exact.
    """
    current = column(current)
    previous = column(previous)
    abs_change = F.abs(current - previous)
    base = F.abs(previous)
    dividend = abs_change * 2_000_000 + base
    divisor = base * 2
    steps = when(
        abs_change < base * 1_000_000_000,
        call_function("div", dividend, divisor).cast("decimal(30,0)"),
    ).otherwise(((dividend - dividend % divisor) / divisor).cast("decimal(30,0)"))
    step = Decimal("0.0001")
    signed_step = when((current > previous) == (previous > 0), step).otherwise(-step)
    return when(previous != 0, (steps * signed_step).cast("decimal(30,4)"))


def spread_bps(bid: ColumnOrName, ask: ColumnOrName) -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    bid, ask = column(bid), column(ask)
    return (ask - bid) / ((ask + bid) / 2) * 10_000
