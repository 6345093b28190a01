"""Display formatting with correct decimal rounding of binary doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _round_tenths_half_even(v: Column) -> Column:
    """round(v * 10) to an integer, deciding halves on the exact binary value of v.

    ``format_string`` rounds half-up on a shortened decimal form, so 81.25
    would print as 81.3.  Here w = v * 10 is computed together with its exact
    rounding error e (Dekker's two-product), and w + e is rounded to the
    nearest integer, ties to even, using only double arithmetic.
    """
    w = v * F.lit(10.0)
    c = F.lit(_SPLIT) * v
    hi = c - (c - v)
    lo = v - hi
    e = (hi * F.lit(10.0) - w) + lo * F.lit(10.0)
    f = F.floor(w)
    d = w - f
    up = (
        F.when(d > 0.5, F.lit(True))
        .when(d < 0.5, F.lit(False))
        .when(e > 0, F.lit(True))
        .when(e < 0, F.lit(False))
        .otherwise(F.pmod(f, F.lit(2)) == 1)
    )
    return (f + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("long")


def percent_one_decimal(fraction: Column) -> Column:
    """fraction * 100 with exactly one decimal and a '%' sign, correctly rounded (0.8125 -> '81.2%')."""
    n = _round_tenths_half_even(fraction.cast("double") * F.lit(100.0))
    a = F.abs(n)
    text = F.concat(
        F.when(n < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(a / 10).cast("long").cast("string"),
        F.lit("."),
        F.pmod(a, F.lit(10)).cast("string"),
        F.lit("%"),
    )
    return F.when(fraction.isNull(), F.lit(None).cast("string")).otherwise(text)
