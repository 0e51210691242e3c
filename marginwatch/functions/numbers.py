"""Numeric parsing and rounding helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading days in a year, used to annualise daily volatility and to turn annual VaR
# into daily VaR.
TRADING_DAYS = 252
SQRT_TRADING_DAYS = math.sqrt(TRADING_DAYS)

# A plain number: optional minus sign, digits, optionally a point and more digits.
# Thousands separators ('1,250'), 'n/a' and blanks are not numbers.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_rate(col: Column | str) -> Column:
    """Numeric value of a rate text, or NULL when it is not a plain number."""
    c = _c(col)
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into NULL so that missing values have a single representation."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def round_half_away(col: Column | str) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3), as long."""
    return F.round(_c(col), 0).cast("long")


def round_half_even(col: Column | str) -> Column:
    """Round to a whole number, halves to even (2.5 -> 2, 3.5 -> 4), as long."""
    return F.bround(_c(col), 0).cast("long")
