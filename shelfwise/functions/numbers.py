"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(col: Column | str, places: int = 0) -> Column:
    """Round a double half-to-even at ``places`` decimals.

    ``rint(x * 10^n) / 10^n`` rounds the scaled binary value, which gives the
    same answer as rounding the double itself; ``bround`` first turns the
    double into its shortest decimal text and can differ on values such as
    2.675.
    """
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_positive(col: Column | str) -> Column:
    """True when the value is present, not NaN and above zero.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the explicit
    NaN test keeps such prices out.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def sign_of(col: Column | str) -> Column:
    """-1.0, 0.0 or 1.0 according to the sign of a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.signum(c)
