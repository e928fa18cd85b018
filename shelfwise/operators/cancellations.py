"""Pairing cancellations with the sales they reverse.

In time order a cancellation takes the latest fitting sale that is still free,
as a closing bracket takes the latest open one. So the pairs follow from how
many sales are open at each line: a cancellation and its sale stand next to
each other among the lines at the same depth. One shuffle and some running
totals find them, with no loop over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import CANCELLATION_PREFIX, convert_lines, row_issue
from shelfwise.schema import LINE_COLUMNS, RAW_COLUMNS, require_columns


def sales_and_cancellations(raw: DataFrame) -> DataFrame:
    """Distinct kept lines, and cancellations of known customers, which have a negative quantity.

    A kept line whose time does not parse fails the job; a cancellation's becomes null, as does a NaN price.
    """
    require_columns(raw, RAW_COLUMNS, "invoice_lines")
    cancels = F.col("customer_id").isNotNull() & F.col("invoice_no").startswith(CANCELLATION_PREFIX) & (F.col("quantity") < 0)
    lines = raw.select(*RAW_COLUMNS).filter(row_issue().isNull() | cancels)
    priced = lines.withColumn("unit_price", F.when(~F.isnan("unit_price"), F.col("unit_price")))
    return convert_lines(priced, strict=F.col("quantity") > 0).dropDuplicates(list(LINE_COLUMNS))


def cancelled_sales(raw: DataFrame) -> DataFrame:
    """Each cancellation with the invoice and time of the sale it reverses, null where none is left.

    A sale fits when customer, stock code and price are equal, the quantity is
    the opposite and it is not later; a null in any of these fits nothing. Each
    sale is reversed once. Partial returns stay unpaired.
    """
    cancels = F.col("quantity") < 0
    key = ["customer_id", "stock_code", "unit_price", "units", "undated"]
    lines = sales_and_cancellations(raw).select(
        "*", cancels.alias("cancels"), F.abs("quantity").alias("units"), F.col("invoice_ts").isNull().alias("undated"))
    placed = lines.withColumn(
        "place", F.row_number().over(Window.partitionBy(*key).orderBy("invoice_ts", "cancels", "invoice_no")))
    so_far = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = placed.withColumn("balance", F.sum(F.when(cancels, -1).otherwise(1)).over(so_far))
    still_open = F.col("balance") - F.least(F.lit(0), F.min("balance").over(so_far))
    depth = balance.withColumn("depth", still_open + F.col("cancels").cast("int"))
    before = F.lag(F.struct("cancels", "invoice_no", "invoice_ts")).over(Window.partitionBy(*key, "depth").orderBy("place"))
    fits = ~F.col("before.cancels") & F.col("stock_code").isNotNull() & F.col("unit_price").isNotNull() & ~F.col("undated")
    return depth.withColumn("before", before).filter(cancels).select(
        "invoice_no", F.col("invoice_ts").alias("cancelled_ts"), "customer_id", "stock_code", "quantity", "unit_price",
        F.when(fits, F.col("before.invoice_no")).alias("sale_invoice_no"),
        F.when(fits, F.col("before.invoice_ts")).alias("sale_ts"))
