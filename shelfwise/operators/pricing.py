"""Weekly price and quantity, log-log price elasticity and price advice.

Weeks run Monday to Sunday and are labelled by their Sunday. The elasticity
is the least-squares slope of ln(max(units, 1)) on ln(price) over a SKU's
weeks, estimated only with enough weeks and enough price variation; it is
rounded before it is classified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import half_even, week_end
from shelfwise.session import ensure_checkpoint_dir

MIN_WEEKS = 6
MIN_PRICE_STD = 0.01

DECREASE, INCREASE, HOLD, INSUFFICIENT = "decrease", "increase", "hold", "insufficient_data"
# Price moves in percent for elastic and moderately inelastic demand.
DECREASE_PCT, INCREASE_PCT = -3.0, 2.0
ELASTIC_BELOW, INELASTIC_BELOW = -1.0, -0.2


def weekly_totals(tx: DataFrame) -> DataFrame:
    """Units, line count and sum of prices per non-null SKU and week with lines.

    All price figures derive from these totals. Null codes are told by a count
    of the code, so that no filter moves below the cleaning's de-duplication.
    """
    return (
        tx.groupBy("stock_code", week_end(F.to_date("invoice_ts")).alias("week_end"))
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("unit_price").alias("price_sum"),
            F.count("stock_code").alias("_coded"),
        )
        .filter(F.col("_coded") > 0)
        .drop("_coded")
    )


def weekly_prices(totals: DataFrame) -> DataFrame:
    """Units, line count and unweighted mean price of each week in ``weekly_totals``.

    The mean is the exact decimal sum over the line count, converted once to
    double. Only weeks with units and price above zero are kept.
    """
    return totals.select(
        "stock_code",
        "week_end",
        "units",
        F.col("lines").cast("long").alias("lines"),
        (F.col("price_sum").cast("double") / F.col("lines").cast("double")).alias("price"),
    ).filter((F.col("units") > 0) & (F.col("price") > 0))


def weekly_price_quantity(tx: DataFrame) -> DataFrame:
    """Units, line count and unweighted mean price per SKU and week with lines."""
    return weekly_prices(weekly_totals(tx))


def price_elasticity(weekly: DataFrame, min_weeks: int = MIN_WEEKS, min_std: float = MIN_PRICE_STD) -> DataFrame:
    """Weeks, weekly price deviation and rounded elasticity per SKU (null when not estimable)."""
    log_units = F.log(F.greatest(F.col("units"), F.lit(1)).cast("double"))
    log_price = F.log(F.col("price"))
    stats = weekly.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("weeks"),
        F.stddev_samp("price").alias("price_std"),
        F.regr_slope(log_units, log_price).alias("_slope"),
    )
    estimable = (F.col("weeks") >= min_weeks) & (F.col("price_std") > min_std)
    return stats.select(
        "stock_code",
        "weeks",
        "price_std",
        F.when(estimable, half_even(F.col("_slope"), 2)).alias("elasticity"),
    )


def pooled_elasticity(weekly: DataFrame, min_std: float = MIN_PRICE_STD) -> DataFrame:
    """Elasticity of every SKU, drawn towards the catalogue's mean the more, the less its own weeks tell.

    A SKU with two weeks and some change of price has a slope of its own. The
    slopes' spread beyond their own errors says how much SKUs truly differ; a
    SKU's weight is that variance against the error of its slope. SKUs without a
    slope get the mean. ``action`` and ``change_pct`` follow the usual thresholds.
    """
    y, x = F.log(F.greatest(F.col("units"), F.lit(1)).cast("double")), F.log(F.col("price"))
    per_sku = weekly.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("weeks"), F.stddev_samp("price").alias("_std"), F.regr_slope(y, x).alias("b"), F.regr_sxx(y, x).alias("s"),
        (F.regr_syy(y, x) - F.try_divide(F.pow(F.regr_sxy(y, x), F.lit(2)), F.regr_sxx(y, x))).alias("r"))
    ensure_checkpoint_dir(weekly.sparkSession)
    has = (F.col("weeks") >= 2) & (F.col("_std") > min_std) & (F.col("s") > 0)
    slopes = per_sku.select("stock_code", "weeks", *[F.when(has, F.col(c)).alias(c) for c in ("b", "s", "r")]).checkpoint()
    with_slope = slopes.filter("b is not null")
    total = with_slope.agg(F.struct(
        F.count(F.lit(1)).alias("k"), (F.sum(F.col("s") * F.col("b")) / F.sum("s")).alias("mean"),
        F.try_divide(F.sum(F.greatest("r", F.lit(0.0))), F.sum(F.col("weeks") - 2)).alias("error"))).scalar()
    weight = F.try_divide(F.col("s"), total["error"])
    spread = with_slope.agg(F.struct(
        F.sum(weight * F.pow(F.col("b") - total["mean"], F.lit(2))).alias("q"), F.sum(weight).alias("w"), F.sum(weight * weight).alias("ww"))).scalar()
    between = F.greatest(F.lit(0.0), F.coalesce(F.try_divide(spread["q"] - total["k"] + 1, spread["w"] - spread["ww"] / spread["w"]), F.lit(0.0)))
    drawn = total["mean"] + (F.col("b") - total["mean"]) * F.try_divide(between, between + F.try_divide(F.lit(1.0), weight))
    alone = (total["k"] == 1) | F.coalesce(total["error"] <= 0, F.lit(True))
    found = slopes.select("stock_code", "weeks", F.col("b").alias("own_slope"), F.when(F.col("b").isNull(), total["mean"]).when(alone, F.col("b")).otherwise(drawn).alias("elasticity"))
    action, change = price_action(half_even("elasticity", 2))
    return found.withColumn("action", action).withColumn("change_pct", change)


def average_prices(totals: DataFrame) -> DataFrame:
    """Line count and unweighted mean unit price per SKU of ``weekly_totals``, rounded half-even to 2 places."""
    per_sku = totals.groupBy("stock_code").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("price_sum").cast("decimal(28,4)").alias("_sum")
    )
    mean = F.bround(F.col("_sum") / F.col("lines"), 2).cast("decimal(18,2)")
    return per_sku.select("stock_code", "lines", mean.alias("current_price"))


def current_price(tx: DataFrame) -> DataFrame:
    """Line count and unweighted mean unit price per SKU."""
    return average_prices(weekly_totals(tx))


def price_action(elasticity: Column) -> tuple[Column, Column]:
    """(action, change_pct) for a rounded elasticity."""
    action = (
        F.when(elasticity.isNull(), F.lit(INSUFFICIENT))
        .when(elasticity < ELASTIC_BELOW, F.lit(DECREASE))
        .when(elasticity < INELASTIC_BELOW, F.lit(INCREASE))
        .otherwise(F.lit(HOLD))
    )
    change = (
        F.when(elasticity.isNull(), F.lit(0.0))
        .when(elasticity < ELASTIC_BELOW, F.lit(DECREASE_PCT))
        .when(elasticity < INELASTIC_BELOW, F.lit(INCREASE_PCT))
        .otherwise(F.lit(0.0))
    )
    return action, change


def recommended_price(price: Column, change_pct: Column) -> Column:
    """Current price moved by ``change_pct`` percent, rounded half-even to 2 places (exact decimals)."""
    factor = (F.lit(100).cast("decimal(10,4)") + change_pct.cast("decimal(10,4)")) / F.lit(100)
    return F.bround(price * factor, 2).cast("decimal(18,2)")


def pricing_advice(prices: DataFrame, elasticities: DataFrame) -> DataFrame:
    """Per SKU: weeks, current price, elasticity, change and recommended price."""
    joined = prices.join(elasticities, "stock_code", "left")
    action, change = price_action(F.col("elasticity"))
    return joined.select(
        "stock_code",
        F.coalesce(F.col("weeks"), F.lit(0)).cast("long").alias("weeks"),
        "current_price",
        "elasticity",
        change.alias("change_pct"),
        recommended_price(F.col("current_price"), change).alias("recommended_price"),
        action.alias("action"),
    )


def pricing_plan(products: DataFrame, advice: DataFrame) -> DataFrame:
    """Price advice for each ranked product row (a code ranked twice gets two rows)."""
    return products.join(advice, "stock_code", "left").select(
        "product_rank",
        "stock_code",
        "description",
        "current_price",
        "elasticity",
        "change_pct",
        "recommended_price",
        "action",
    )


def estimable_prices(plan: DataFrame) -> DataFrame:
    """Rows of a pricing plan with an elasticity."""
    return plan.filter(F.col("elasticity").isNotNull())


def pricing_overview(plan: DataFrame) -> DataFrame:
    """SKUs priced, SKUs with an elasticity and the range of recommended changes."""
    return plan.agg(
        F.count(F.lit(1)).cast("long").alias("skus_priced"),
        F.count("elasticity").cast("long").alias("with_elasticity"),
        F.min("change_pct").alias("min_change_pct"),
        F.max("change_pct").alias("max_change_pct"),
    )
