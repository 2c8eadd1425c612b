"""Number formatting for service responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_decimals(c: Column | str) -> Column:
    """The nearest number with two decimals, judged by the double's exact value, printed with both.

    An exact half goes to the even digit: 0.125 gives 0.12 and 0.375 gives 0.38,
    but 2.675 gives 2.67, as that double is a little less.

    Only where the rounded product with 100 ends in .5 can its rounding error
    decide. That error is exact: both halves of the double, of 26 bits each,
    can be multiplied by 100 without loss.
    """
    c = _column(c)
    product = c * 100.0
    spread = c * float(2**27 + 1)
    high = spread - (spread - c)
    error = (high * 100.0 - product) + (c - high) * 100.0
    below = F.floor(product)
    cents = F.when((product - below == 0.5) & (error != 0.0), below + F.when(error > 0.0, 1).otherwise(0)).otherwise(F.rint(product))
    return F.format_string("%.2f", cents / 100.0)


def two_decimals_half_up(c: Column | str) -> Column:
    """Two decimals with halves rounded up: floor(x * 100 + 0.5) / 100 on the double."""
    return F.format_string("%.2f", F.floor(_column(c) * 100.0 + 0.5) / 100.0)
