"""Orders ranked by how unusual they are among all others.

Each order is described by a few figures. How rare a figure is, counted over all
orders, adds to the order's score; the rarest one is the reason given. Figures
are rounded and sums are whole numbers, so partitions and row order change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import CODE_KEYS, CODE_SALTS, with_code_keys
from shelfwise.operators.joins import SALT, broadcast_bounded, join_per_key
from shelfwise.operators.recommend import numbered
from shelfwise.session import ensure_checkpoint_dir

#: Figures are logarithms, in steps of a tenth up to 200 steps either way; hours are their own steps.
STEPS = 200
FIGURES = {
    "size": ("unusually few lines", "unusually many lines"),
    "value": ("unusually low value", "unusually high value"),
    "price": ("prices far below usual", "prices far above usual"),
    "quantity": ("quantities far below usual", "quantities far above usual"),
    "hour": ("unusual time of day", "unusual time of day"),
}
_PARTS = 1_000_000


def _whole_log(value: Column) -> Column:
    return F.round(F.log(value.cast("double")) * _PARTS).cast("long")


def _step(value: Column) -> Column:
    return F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.round(value * 10))).cast("int")


def order_figures(lines: DataFrame) -> DataFrame:
    """One row per invoice: lines, value and the step of each figure.

    ``lines`` are distinct cleaned lines with ``original_quantity``. Prices and
    quantities are compared with the product's mean over all its lines.
    """
    dealt = [c for c in lines.columns if c == SALT]  # lines from ``drop_copies`` are where the join needs them
    coded = with_code_keys(lines).select("invoice_no", "invoice_ts", "stock_code", "original_quantity", "unit_price", _whole_log(F.col("unit_price")).alias("p"), _whole_log(F.col("original_quantity")).alias("q"),
                                         *CODE_KEYS, *dealt)
    usual = coded.groupBy("_code").agg((F.sum("p") / F.count("p")).alias("usual_p"), (F.sum("q") / F.count("q")).alias("usual_q"))
    usual = usual.withColumn("_null_code", F.explode(F.array(F.lit(False), F.lit(True))))
    # Every code has its means. An inner join would add null checks to the lines alone, which would then be read twice.
    compared = join_per_key(coded, usual, CODE_KEYS, "left", CODE_SALTS, salt_columns=["invoice_no"])
    away = lambda own, mean: F.sum(F.round(F.col(own) - F.col(mean)).cast("long")) / F.count(F.lit(1)) / _PARTS
    per_order = compared.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("original_quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("order_value"),
        away("p", "usual_p").alias("price"), away("q", "usual_q").alias("quantity"), F.hour(F.min("invoice_ts")).alias("hour"))
    return per_order.select("invoice_no", "lines", "order_value", _step(F.log("lines")).alias("size"), _step(F.log(F.col("order_value").cast("double"))).alias("value"),
                            _step(F.col("price")).alias("price"), _step(F.col("quantity")).alias("quantity"), F.col("hour").cast("int").alias("hour"))


def _rarity(orders: DataFrame, figure: str) -> DataFrame:
    """For each step of a figure, how rare it is: minus the logarithm of the share of orders at least as far out on its side."""
    counts = orders.groupBy(figure).agg(F.count(F.lit(1)).alias("n"))
    everyone, below = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), Window.orderBy(figure)
    total = F.sum("n").over(everyone)
    if figure == "hour":
        return counts.select(figure, (-F.log(F.col("n") / total)).alias(f"{figure}_rare"), F.lit(1).alias(f"{figure}_side"))
    low, high = F.sum("n").over(below), total - F.sum("n").over(below) + F.col("n")
    return counts.select(figure, (-F.log(F.least(low, high) / total)).alias(f"{figure}_rare"), (high < low).cast("int").alias(f"{figure}_side"))


def unusual_orders(lines: DataFrame) -> DataFrame:
    """Every invoice with its score (0 to 1), its rank and what is most unusual about it."""
    ensure_checkpoint_dir(lines.sparkSession)
    orders = order_figures(lines).checkpoint()
    for figure in FIGURES:
        orders = orders.join(broadcast_bounded(_rarity(orders.select(figure), figure), 2 * STEPS + 1), figure)
    rare = [F.col(f"{f}_rare") for f in FIGURES]
    score = F.round(1 - F.exp(-sum(rare) / 10), 12)
    names = F.array(*[F.struct(F.round(F.col(f"{f}_rare"), 9).alias("rare"), F.when(F.col(f"{f}_side") == 1, high).otherwise(low).alias("reason")) for f, (low, high) in FIGURES.items()])
    scored = orders.select("invoice_no", F.col("lines").cast("long").alias("lines"), "order_value", score.alias("score"), F.array_max(names)["reason"].alias("reason")).withColumn(
        "place", F.struct((-F.col("score")).alias("s"), "invoice_no")).checkpoint()
    ranks = numbered(scored, "place", "rank")
    return scored.join(ranks, "place").select("invoice_no", "lines", "order_value", "score", (F.col("rank") + 1).cast("long").alias("unusual_rank"), "reason")
