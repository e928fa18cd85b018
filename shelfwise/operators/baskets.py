"""Products bought together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import broadcast_bounded, join_per_key
from shelfwise.session import ensure_checkpoint_dir


def basket_pairs(lines: DataFrame, products: DataFrame, max_products: int) -> DataFrame:
    """For each top product, every other code on its invoices, with support and lift.

    A basket is one invoice; a code counts once in it. Only the top products
    (at most ``max_products``) are paired, so an invoice of n codes gives at
    most ``max_products`` times n rows, never all its pairs. Support is the
    share of all baskets that hold both codes; lift compares that with chance.
    Pairs are ranked by shared baskets, ties to the smaller code.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    items = lines.select("invoice_no", "stock_code").distinct().checkpoint()
    codes = broadcast_bounded(products.select("stock_code").distinct(), max_products)
    tops = items.join(codes, "stock_code", "left_semi").groupBy("invoice_no").agg(
        F.collect_set("stock_code").alias("tops")
    )
    coded = items.filter(F.col("stock_code").isNotNull()).withColumnRenamed("stock_code", "paired_code")
    together = (
        join_per_key(coded, tops, ["invoice_no"], "inner", salt_columns=["paired_code"])
        .select(F.explode("tops").alias("stock_code"), "paired_code")
        .groupBy("stock_code", "paired_code")
        .agg(F.count(F.lit(1)).alias("invoices_both"))
    )
    sold = coded.groupBy("paired_code").agg(F.count(F.lit(1)).alias("invoices_paired"))
    # A product shares every one of its own baskets with itself.
    own = F.max(F.when(F.col("stock_code") == F.col("paired_code"), F.col("invoices_both")))
    counted = together.withColumn("invoices_own", own.over(Window.partitionBy("stock_code"))).filter(
        F.col("stock_code") != F.col("paired_code")
    )
    baskets = items.select(F.countDistinct("invoice_no")).scalar()
    both = F.col("invoices_both").cast("double")
    rank = F.row_number().over(Window.partitionBy("stock_code").orderBy(F.desc("invoices_both"), "paired_code"))
    return counted.join(sold, "paired_code").select(
        "stock_code",
        rank.alias("pair_rank"),
        "paired_code",
        "invoices_both",
        (both / baskets).alias("support"),
        (both * baskets / (F.col("invoices_own").cast("double") * F.col("invoices_paired"))).alias("lift"),
    )
