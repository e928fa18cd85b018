"""Column-expression helpers shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
Spark SQL functions, so it stays inside whole-stage code generation.
"""

from shelfwise.functions.dates import (
    INVOICE_TIME_FORMAT,
    invoice_time,
    invoice_time_is_valid,
    week_end,
)
from shelfwise.functions.numbers import half_even, is_positive, sign_of
from shelfwise.functions.text import (
    TOKEN_PATTERN,
    is_shouted,
    strip_unicode_space,
)

__all__ = [
    "INVOICE_TIME_FORMAT",
    "TOKEN_PATTERN",
    "half_even",
    "invoice_time",
    "invoice_time_is_valid",
    "is_positive",
    "is_shouted",
    "sign_of",
    "strip_unicode_space",
    "week_end",
]
