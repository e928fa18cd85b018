"""Join helpers that stay safe when one key holds a large share of the rows.

Per-key statistics (a SKU's quantity cap, say) are joined back onto
line-level rows. A plain shuffle join sends every line of a hot SKU to one
task; ``join_per_key`` spreads each key over ``buckets`` tasks by salting the
line side with a hash of the row and repeating the small side once per salt.
``broadcast_bounded`` broadcasts only tables whose row count is bounded by a
parameter the caller states (a top-n list, k segments), never tables that
grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salt buckets per key. Each key's line rows spread over this many tasks;
# the per-key side is repeated this many times.
DEFAULT_SALT_BUCKETS = 16

# Broadcast limit for tables bounded by a parameter (top-n products, k segments).
MAX_BOUNDED_BROADCAST_ROWS = 100_000

SALT = "__salt"


def with_salt(lines: DataFrame, salt_columns: Sequence[str], buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The lines with the salt that ``join_per_key`` spreads each key by."""
    return lines.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(buckets)).cast("int"))


def join_per_key(lines: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left",
                 buckets: int = DEFAULT_SALT_BUCKETS, salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Join a one-row-per-key table onto line rows, splitting hot keys.

    ``per_key`` must hold at most one row per key. Null keys never match.
    The salt hashes ``salt_columns`` (default: every column); any columns that
    vary within a key spread it evenly. Lines that already have a salt (of as
    many buckets) keep it, so lines dealt out by keys and salt are not moved again.
    """
    if buckets <= 1:
        return lines.join(per_key, list(keys), how)
    salted_lines = lines if SALT in lines.columns else with_salt(lines, salt_columns or lines.columns, buckets)
    salted_keys = per_key.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_lines.join(salted_keys, [*keys, SALT], how).drop(SALT)


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a table whose size the caller bounds by a parameter.

    ``max_rows`` is the caller's proven bound (for example ``n`` of a top-n
    list); a bound above ``MAX_BOUNDED_BROADCAST_ROWS`` is refused and the
    table is joined by shuffle instead.
    """
    if max_rows <= MAX_BOUNDED_BROADCAST_ROWS:
        return F.broadcast(df)
    return df
