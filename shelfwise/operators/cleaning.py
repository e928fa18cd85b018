"""Cleaning, validation and profiling of the raw sales export.

Rules, in order: strip the description (null becomes ``'nan'``), drop lines
with no customer, drop cancellations (invoice number starting with upper-case
``C``), keep lines whose quantity and price are both above zero, parse the
invoice time (a kept line that does not parse fails the job), turn the
customer text into an integer, keep one copy of lines equal in all eight
columns, cap each SKU's quantities at its 99.5th percentile and price the
lines.

The cap is computed from per-(SKU, quantity) counts, so a SKU with a huge
number of lines still reduces to a handful of rows before anything is
grouped by SKU alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import (
    half_even,
    invoice_time,
    invoice_time_is_valid,
    is_positive,
    strip_unicode_space,
)
from shelfwise.operators.joins import SALT, join_per_key, with_salt
from shelfwise.schema import CLEAN_COLUMNS, LINE_COLUMNS, RAW_COLUMNS, require_columns
from shelfwise.session import ensure_checkpoint_dir

# Row rules in the order they apply; a rejected row is reported under the first it fails.
ISSUE_MISSING_CUSTOMER = "missing_customer"
ISSUE_CANCELLATION = "cancellation"
ISSUE_NON_POSITIVE = "non_positive"
ISSUE_DUPLICATE = "duplicate"
ISSUE_KEPT = "kept"
ISSUE_BULK_ANOMALY = "bulk_anomaly"

CANCELLATION_PREFIX = "C"
CAP_QUANTILE = 0.995

# Lines that one task compares at most, on average; it holds them in memory.
LINES_PER_TASK = 500_000
# Tasks over which the lines of one code are spread, so that a best-seller's fit in memory too.
CODE_SALTS = 32

# A stock code as a join key that is never null: the code or '', and whether it is null.
CODE_KEYS = ("_code", "_null_code")


def row_issue(cancel_prefix: str = CANCELLATION_PREFIX) -> Column:
    """The first row rule a raw line fails, or null when it passes all three."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit(ISSUE_MISSING_CUSTOMER))
        .when(F.coalesce(F.col("invoice_no").startswith(cancel_prefix), F.lit(False)),
              F.lit(ISSUE_CANCELLATION))
        .when(~(is_positive("quantity") & is_positive("unit_price")), F.lit(ISSUE_NON_POSITIVE))
    )


def customer_number(text: Column) -> Column:
    """Customer text such as ``'20417.0'`` or ``'20417'`` as an integer."""
    return text.cast("decimal(38,6)").cast("long")


def convert_lines(kept: DataFrame, strict: bool | Column = True) -> DataFrame:
    """Turn raw lines that passed the row rules into typed line columns."""
    return kept.select(
        F.col("invoice_no"),
        F.col("stock_code"),
        strip_unicode_space(F.coalesce(F.col("description"), F.lit("nan"))).alias("description"),
        F.col("quantity").cast("long").alias("quantity"),
        invoice_time("invoice_date", strict=strict).alias("invoice_ts"),
        F.col("unit_price").cast("decimal(18,4)").alias("unit_price"),
        customer_number(F.col("customer_id")).alias("customer_id"),
        F.col("country"),
    )


def passing_lines(raw: DataFrame, strict: bool = True, cancel_prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Raw lines that pass the row rules, converted (repeats still present)."""
    require_columns(raw, RAW_COLUMNS, "invoice_lines")
    kept = raw.select(*RAW_COLUMNS).filter(row_issue(cancel_prefix).isNull())
    if not strict:
        kept = kept.filter(invoice_time_is_valid("invoice_date"))
    return convert_lines(kept, strict=strict)


def with_code_keys(df: DataFrame) -> DataFrame:
    """The rows with ``CODE_KEYS``, unless they have them."""
    if CODE_KEYS[0] in df.columns:
        return df
    return df.withColumn("_code", F.coalesce("stock_code", F.lit(""))).withColumn("_null_code", F.col("stock_code").isNull())


def drop_copies(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """One copy of each line equal in all columns, dealt out by ``CODE_KEYS`` and a salt, which are kept.

    Copies are rare, so the lines are dealt out before they are compared: no
    task holds more lines than its share, however many a file has. Joins per
    code (``join_per_key``) then find the lines where they need them.

    There are as many shares as ``spark.sql.shuffle.partitions`` says, and more
    when they would exceed ``LINES_PER_TASK``. ``n_lines`` is a known upper
    bound of the lines; without it they are counted.
    """
    tasks = (lines.count() if n_lines is None else n_lines) // LINES_PER_TASK + 1
    more = [tasks] if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    keyed = with_salt(with_code_keys(lines), ["invoice_no", "invoice_ts"], CODE_SALTS)
    return keyed.repartition(*more, *CODE_KEYS, SALT).dropDuplicates()


def distinct_passing_lines(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Raw lines that pass the row rules, converted and dealt out, with one copy of each (see ``drop_copies``)."""
    # Counting the raw lines reads no column, counting those that pass would.
    return drop_copies(passing_lines(raw, strict=strict), raw.count())


def distinct_lines(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Converted lines with one copy of each line equal in all eight columns."""
    return distinct_passing_lines(raw, strict).select(*LINE_COLUMNS)


def sku_caps(lines: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Per SKU (the null code included): line count, interpolated ``q`` quantile cap, max and lines above it.

    With sorted quantities x0..x(n-1) and p = q(n-1) the cap is
    x(floor p) + (p - floor p)(x(floor p + 1) - x(floor p)). The quantiles
    are read from cumulative counts of distinct quantities, so the work per
    SKU is bounded by its number of distinct quantities.
    """
    # The null-code group is kept here and dropped at the end: filtering first
    # would push below the de-duplication and stop the cleaning plan from
    # sharing one de-duplication shuffle between its two branches. A null
    # code never matches the equi-join that applies the caps.
    return caps_from_counts(lines.groupBy("stock_code", "quantity").agg(F.count(F.lit(1)).alias("cnt")), q)


def caps_from_counts(counts: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """As ``sku_caps``, from the number of lines (``cnt``) of each SKU and quantity."""
    by_sku = Window.partitionBy("stock_code")
    running = by_sku.orderBy("quantity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.col("n_lines")
    p = F.lit(float(q)) * (n - 1).cast("double")
    k = F.floor(p)
    k_next = F.least(k + 1, n - 1)
    below = F.col("upto") - F.col("cnt")
    at_rank = lambda r: F.max(F.when((below <= r) & (r < F.col("upto")), F.col("quantity"))).over(by_sku)
    ranked = (
        counts.withColumn("upto", F.sum("cnt").over(running))
        .withColumn("n_lines", F.sum("cnt").over(by_sku))
        .withColumn("x_lo", at_rank(k).cast("double"))
        .withColumn("x_hi", at_rank(k_next).cast("double"))
        .withColumn("cap", F.col("x_lo") + (p - k) * (F.col("x_hi") - F.col("x_lo")))
    )
    return ranked.groupBy("stock_code").agg(
        F.max("n_lines").alias("n_lines"),
        F.max("cap").alias("cap"),
        F.max("quantity").alias("max_quantity"),
        F.coalesce(F.sum(F.when(F.col("quantity") > F.col("cap"), F.col("cnt"))), F.lit(0)).cast("long")
        .alias("anomalies"),
    )


def quantity_caps(lines: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Per non-null SKU: line count, interpolated ``q`` quantile cap, max and lines above it."""
    return sku_caps(lines, q).filter(F.col("stock_code").isNotNull())


def capped_quantity(original: Column) -> tuple[Column, Column]:
    """Whether a line's quantity is above its code's ``cap``, and the quantity after capping."""
    anomaly = F.col("stock_code").isNotNull() & F.coalesce(original > F.col("cap"), F.lit(False))
    return anomaly, F.when(anomaly, F.rint(F.col("cap")).cast("long")).otherwise(original)


def apply_caps(lines: DataFrame, caps: DataFrame) -> DataFrame:
    """Cap distinct lines with per-SKU caps and price them.

    ``caps`` holds ``stock_code`` and ``cap`` (one row per code; the null code
    may be present and is ignored). Adds ``original_quantity``, ``cap`` and
    ``is_bulk_anomaly``; ``quantity`` becomes the capped quantity.
    """
    # Join on a key that is never null, (code or '', code is null), so that no
    # "code is not null" filter is inferred into the caps branch; both
    # branches then share one de-duplication shuffle. Null codes are never capped.
    caps = with_code_keys(caps.select("stock_code", "cap")).select(*CODE_KEYS, "cap")
    joined = join_per_key(
        with_code_keys(lines), caps, CODE_KEYS, "left", CODE_SALTS, salt_columns=["invoice_no", "invoice_ts"]
    ).drop(*CODE_KEYS)
    anomaly, capped = capped_quantity(F.col("original_quantity"))
    return (
        joined.withColumnRenamed("quantity", "original_quantity")
        .withColumn("is_bulk_anomaly", anomaly)
        .withColumn("quantity", capped)
        .withColumn("revenue", (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)"))
    )


def capped_lines(raw: DataFrame, q: float = CAP_QUANTILE, strict: bool = True) -> DataFrame:
    """Distinct lines with their SKU cap, original and capped quantity and revenue."""
    lines = distinct_passing_lines(raw, strict)
    return apply_caps(lines, sku_caps(lines, q))


def clean_transactions(raw: DataFrame, q: float = CAP_QUANTILE, strict: bool = True) -> DataFrame:
    """Cleaned, de-duplicated, capped and priced invoice lines.

    ``strict`` (the default) fails the job when a kept line's invoice time
    does not parse; with ``strict=False`` such lines are dropped instead.
    """
    return capped_lines(raw, q, strict).select(*CLEAN_COLUMNS)


def described_units(raw: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Capped units per code, description and original quantity: what ``clean_transactions`` adds up to.

    Rankings of products need no more than these counts, so the lines are
    compared once, and no cap is joined to a line.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    counts = distinct_lines(raw).groupBy("stock_code", "description", "quantity").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    caps = caps_from_counts(counts.groupBy("stock_code", "quantity").agg(F.sum("cnt").alias("cnt")), q).select("stock_code", "cap")
    units = capped_quantity(F.col("quantity"))[1] * F.col("cnt")
    return counts.join(caps, "stock_code", "left").select("stock_code", "description", units.alias("quantity"))


def bulk_order_anomalies(raw: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Lines whose quantity was above their SKU's cap, with both quantities and the cap."""
    # Written as one value over both sides of the join: a condition on the lines
    # alone would move below one of the two uses of the de-duplicated lines,
    # which would then be read and de-duplicated twice.
    above = F.coalesce(F.when(F.col("stock_code").isNotNull(), F.col("original_quantity")), F.lit(0)) > F.coalesce(F.col("cap"), F.lit(float("inf")))
    return capped_lines(raw, q).filter(above).select(
        "invoice_no",
        "stock_code",
        "description",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        "original_quantity",
        F.col("quantity").alias("capped_quantity"),
        "cap",
    )


def cleaning_profile(raw: DataFrame, tx: DataFrame) -> DataFrame:
    """One-row record of a cleaning run: counts, date range, distinct keys and revenue."""
    rows_in = raw.select(F.count(F.lit(1))).scalar()
    stats = tx.agg(
        F.count(F.lit(1)).alias("rows_after_cleaning"),
        F.count_if(F.col("is_bulk_anomaly")).alias("anomalies_capped"),
        F.to_date(F.min("invoice_ts")).alias("first_date"),
        F.to_date(F.max("invoice_ts")).alias("last_date"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.countDistinct("stock_code").alias("n_products"),
        F.countDistinct("country").alias("n_countries"),
        F.countDistinct("invoice_no").alias("n_invoices"),
        F.sum("revenue").alias("revenue_sum"),
    )
    removed = rows_in - F.col("rows_after_cleaning")
    return stats.select(
        rows_in.alias("rows_in"),
        F.col("anomalies_capped").cast("long").alias("anomalies_capped"),
        F.col("rows_after_cleaning").cast("long").alias("rows_after_cleaning"),
        removed.cast("long").alias("rows_removed"),
        half_even(F.try_divide(removed * 100.0, rows_in.cast("double")), 2).alias("pct_removed"),
        "first_date",
        "last_date",
        F.col("n_customers").cast("long").alias("n_customers"),
        F.col("n_products").cast("long").alias("n_products"),
        F.col("n_countries").cast("long").alias("n_countries"),
        F.col("n_invoices").cast("long").alias("n_invoices"),
        F.bround(F.col("revenue_sum"), 2).cast("decimal(38,2)").alias("total_revenue"),
    )


def lenient_cleaning_profile(raw: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """The cleaning record when kept lines with an unreadable invoice time are dropped, not fatal.

    Same columns as ``cleaning_profile`` plus ``unreadable_dates``: the raw
    lines that pass the row rules but whose time does not parse.
    """
    tx = clean_transactions(raw, q, strict=False)
    unreadable = raw.select(
        F.count_if(row_issue().isNull() & ~invoice_time_is_valid("invoice_date"))
    ).scalar()
    return cleaning_profile(raw, tx).withColumn("unreadable_dates", unreadable.cast("long"))


def raw_line_issue_counts(raw: DataFrame, tx: DataFrame) -> DataFrame:
    """Rows per cleaning outcome: three row rules, duplicates, kept, and capped (six rows)."""
    require_columns(raw, RAW_COLUMNS, "invoice_lines")
    issue = row_issue()
    raw_counts = raw.agg(
        F.count_if(issue == ISSUE_MISSING_CUSTOMER).alias("missing_customer"),
        F.count_if(issue == ISSUE_CANCELLATION).alias("cancellation"),
        F.count_if(issue == ISSUE_NON_POSITIVE).alias("non_positive"),
        F.count_if(issue.isNull()).alias("passing"),
    )
    counts = tx.agg(F.struct(F.count(F.lit(1)).alias("kept"), F.count_if(F.col("is_bulk_anomaly")).alias("bulk"))).scalar()
    kept, bulk = counts["kept"], counts["bulk"]
    return raw_counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("issue"), value.cast("long").alias("rows"))
                    for name, value in (
                        (ISSUE_MISSING_CUSTOMER, F.col("missing_customer")),
                        (ISSUE_CANCELLATION, F.col("cancellation")),
                        (ISSUE_NON_POSITIVE, F.col("non_positive")),
                        (ISSUE_DUPLICATE, F.col("passing") - kept),
                        (ISSUE_KEPT, kept),
                        (ISSUE_BULK_ANOMALY, bulk),
                    )
                ]
            )
        )
    ).select("issue", F.col("rows").cast("long").alias("rows"))


def quarantine_rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines a row rule rejects, unchanged, with the first rule they fail."""
    require_columns(raw, RAW_COLUMNS, "invoice_lines")
    return (
        raw.select(*RAW_COLUMNS)
        .withColumn("reason", row_issue())
        .filter(F.col("reason").isNotNull())
    )


def invoice_date_check(raw: DataFrame) -> DataFrame:
    """Raw lines whose invoice time is missing or unreadable, and whether cleaning keeps them.

    Never raises: a row with ``would_be_kept`` true is exactly what makes a
    strict clean fail.
    """
    require_columns(raw, RAW_COLUMNS, "invoice_lines")
    return (
        raw.select(*RAW_COLUMNS)
        .filter(~invoice_time_is_valid("invoice_date"))
        .withColumn("would_be_kept", row_issue().isNull())
    )
