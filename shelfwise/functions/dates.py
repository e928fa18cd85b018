"""Date and time column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice time text: month first, unpadded numbers allowed, 24-hour clock.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"


def invoice_time_is_valid(text: Column | str) -> Column:
    """True when the text is a real month/day/year hour:minute time.

    ``try_to_timestamp`` never raises, so this is safe on any row. The whole
    text must match; surrounding characters make it invalid.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(t, F.lit(INVOICE_TIME_FORMAT)).isNotNull()


def invoice_time(text: Column | str, strict: bool | Column = True) -> Column:
    """Parse invoice time text to ``timestamp_ntz``.

    With ``strict`` a row whose text does not parse raises an error that
    fails the job, naming the offending text; otherwise it becomes null.
    ``strict`` may be a condition that says which rows are to fail.
    The parse runs only on rows where it is evaluated, so apply it after the
    row filters.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.to_timestamp_ntz(t, F.lit(INVOICE_TIME_FORMAT))
    valid = invoice_time_is_valid(t)
    if strict is not False:
        message = F.concat(
            F.lit("invoice_date does not parse as M/d/yyyy H:mm on a kept line: "),
            F.coalesce(F.concat(F.lit("'"), t, F.lit("'")), F.lit("NULL")),
        )
        failing = F.raise_error(message).cast("timestamp_ntz")
        if strict is True:
            return F.when(valid, parsed).otherwise(failing)
        return F.when(valid, parsed).when(strict, failing)
    return F.when(valid, parsed)


def week_end(day: Column | str) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``day``.

    ``weekday`` numbers Monday 0 to Sunday 6; ``next_day(d, 'Sun')`` would move
    a Sunday on by a whole week.
    """
    d = F.col(day) if isinstance(day, str) else day
    return F.date_add(d, F.lit(6) - F.weekday(d))
