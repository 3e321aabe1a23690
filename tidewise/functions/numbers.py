"""Number rules: digits, divisibility tags and exact 64-bit arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_long(col: str | Column) -> Column:
    """Widen to 64 bits before arithmetic so squares and cubes cannot wrap."""
    return _c(col).cast("long")


def power(col: str | Column, n: int) -> Column:
    v = as_long(col)
    out = v
    for _ in range(n - 1):
        out = out * v
    return out


def decimal_text(col: str | Column) -> Column:
    """Decimal text of an integer: minus sign, no leading zeros."""
    return _c(col).cast("string")


def digits_contain(col: str | Column, digit: str) -> Column:
    return F.coalesce(decimal_text(col).contains(digit), F.lit(False))


def divisible_by(col: str | Column, d: int) -> Column:
    return F.coalesce((as_long(col) % d) == 0, F.lit(False))


# Tags given to numbers by their divisors, in output order.
DIVISOR_TAGS = {"div2": 2, "div3": 3, "div5": 5}
