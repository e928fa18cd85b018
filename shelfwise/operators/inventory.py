"""Stock policy per SKU: safety stock, reorder point, stock on hand, cover and status.

Every rule is column arithmetic on one row per SKU. The forecast is read
already rounded to 1 place, so a forecast of 0.04 counts as no demand: cover
is then undefined and the SKU is overstocked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_even
from shelfwise.session import ensure_checkpoint_dir

LEAD_TIME_DAYS = 7
SERVICE_Z = 1.65
PROXY_STOCK_DAYS = 21
MAX_COVER_DAYS = 45

UNDERSTOCK = "understock"
OVERSTOCK = "overstock"
HEALTHY = "healthy"

PLAN_COLUMNS = (
    "stock_code",
    "description",
    "avg_daily_demand",
    "forecast_daily_demand",
    "safety_stock",
    "reorder_point",
    "stock_on_hand",
    "days_of_cover",
    "status",
)


def stock_status(cover, forecast, lead_time: int = LEAD_TIME_DAYS, max_cover: float = MAX_COVER_DAYS):
    """'understock' below the lead time, 'overstock' above ``max_cover`` or with no demand."""
    return (
        F.when(forecast <= 0, F.lit(OVERSTOCK))
        .when(cover < lead_time, F.lit(UNDERSTOCK))
        .when(cover > max_cover, F.lit(OVERSTOCK))
        .otherwise(F.lit(HEALTHY))
    )


def inventory_plan(stats: DataFrame, forecast_summary: DataFrame, stock: DataFrame | None = None,
                   lead_time: int = LEAD_TIME_DAYS, z: float = SERVICE_Z,
                   proxy_days: int = PROXY_STOCK_DAYS, max_cover: float = MAX_COVER_DAYS) -> DataFrame:
    """Stock policy for each SKU present in both ``stats`` and ``forecast_summary``.

    ``stats`` holds ``mean_units`` and ``std_units`` of the whole daily
    history; ``forecast_summary`` holds ``avg_daily_forecast`` (and a
    ``description`` when known). With a ``stock`` table of
    ``(stock_code, on_hand)`` the counted figure replaces the proxy of
    ``proxy_days`` days of mean demand, and ``stock_source`` says which was used.
    """
    summary_cols = ["stock_code", "avg_daily_forecast"]
    if "description" in forecast_summary.columns:
        summary_cols.append("description")
    joined = stats.select("stock_code", "mean_units", "std_units").join(
        forecast_summary.select(*summary_cols), "stock_code", "inner"
    )
    m, s, f = F.col("mean_units"), F.col("std_units"), F.col("avg_daily_forecast")
    safety = F.lit(z) * s * F.lit(math.sqrt(lead_time))
    proxy = half_even(m * float(proxy_days), 0).cast("long")
    if stock is not None:
        joined = joined.join(stock.select("stock_code", "on_hand"), "stock_code", "left")
        on_hand = F.coalesce(F.col("on_hand"), proxy)
        source = F.when(F.col("on_hand").isNotNull(), F.lit("count")).otherwise(F.lit("proxy"))
    else:
        on_hand = proxy
        source = None
    joined = joined.withColumn("_stock", on_hand)
    cover = F.when(f > 0, F.col("_stock").cast("double") / f)
    cols = [
        "stock_code",
        F.col("description") if "description" in summary_cols else None,
        half_even(m, 1).alias("avg_daily_demand"),
        f.alias("forecast_daily_demand"),
        half_even(safety, 0).cast("long").alias("safety_stock"),
        half_even(f * float(lead_time) + safety, 0).cast("long").alias("reorder_point"),
        F.col("_stock").alias("stock_on_hand"),
        source.alias("stock_source") if source is not None else None,
        half_even(cover, 1).alias("days_of_cover"),
        stock_status(cover, f, lead_time, max_cover).alias("status"),
    ]
    return joined.select(*[c for c in cols if c is not None])


def stock_at_risk(plan: DataFrame) -> DataFrame:
    """SKUs whose status is understock or overstock."""
    return plan.filter(F.col("status").isin(UNDERSTOCK, OVERSTOCK))


def stock_risk_counts(plan: DataFrame) -> DataFrame:
    """Numbers of SKUs analysed, understocked and overstocked (one row, zeros when empty)."""
    return plan.agg(
        F.count(F.lit(1)).cast("long").alias("skus_analysed"),
        F.count_if(F.col("status") == UNDERSTOCK).cast("long").alias("understocked"),
        F.count_if(F.col("status") == OVERSTOCK).cast("long").alias("overstocked"),
    )


def purchase_orders(plan: DataFrame, stock: DataFrame) -> DataFrame:
    """What to order of each SKU whose counted stock is below its reorder point.

    SKUs without a count get no order: the plan's own stock figure is an estimate.
    """
    counted = stock.select("stock_code", "counted_at", "on_hand")
    short = plan.select("stock_code", "reorder_point").join(counted, "stock_code").filter("on_hand < reorder_point")
    return short.select(
        "stock_code", "counted_at", "on_hand", "reorder_point",
        (F.col("reorder_point") - F.col("on_hand")).alias("order_units"),
    )


def place_orders(spark, path: str, orders: DataFrame) -> None:
    """Append the orders to the table at ``path``; a stock count that has led to an order leads to no other.

    The table is partitioned by the day of the count, so only days with new orders are compared.
    """
    from shelfwise.plans.store import read_table_or_none, rows_near, write_table

    ensure_checkpoint_dir(spark)
    incoming = orders.withColumn("count_day", F.to_date("counted_at")).checkpoint()
    placed = read_table_or_none(spark, path)
    if placed is not None:
        known = rows_near(placed, incoming, "count_day").select("stock_code", "counted_at")
        incoming = incoming.join(known, ["stock_code", "counted_at"], "left_anti")
    write_table(incoming, path, mode="append", partition_by=["count_day"])


SERVICE_PCT = 95
MIN_HISTORY_DAYS = 44


def _sum_of_next_days(lead_time: int) -> list[float]:
    """How much each of the last seven days, today first, weighs in the rolling forecast's sum over the lead time."""
    weights = []
    for day in range(7):
        values = [float(i == 6 - day) for i in range(7)]
        for _ in range(lead_time):
            values.append(sum(values[-7:]) / 7)
        weights.append(sum(values[7:]))
    return weights


def safety_stock_from_errors(series: DataFrame, lead_time: int = LEAD_TIME_DAYS, service_pct: int = SERVICE_PCT) -> DataFrame:
    """Safety stock that would have covered the forecast's past errors, and how that rule did on later dates.

    An error is what was sold in the lead time after a day beyond that day's
    rolling forecast. The buffer is the error that ``service_pct`` percent of
    one more than all errors do not exceed, which keeps the promise for a new
    error drawn like the old ones. ``met_pct`` checks it: a buffer from the first
    85% of the errors against the others, beside the usual formula's
    (``formula_met_pct``). SKUs with too few errors for a buffer are left out.
    """
    by_day = Window.partitionBy("stock_code").orderBy("ds")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    ahead = by_day.rowsBetween(1, lead_time)
    forecast = sum(w * F.lag("units", i).over(by_day) for i, w in enumerate(_sum_of_next_days(lead_time)))
    days = series.select("stock_code", "ds", F.row_number().over(by_day).alias("day"), forecast.alias("forecast"), F.stddev_samp("units").over(upto).alias("spread"),
                         F.when(F.count("units").over(ahead) == lead_time, F.sum("units").over(ahead)).alias("sold"))
    known = (F.col("day") >= MIN_HISTORY_DAYS) & F.col("sold").isNotNull()
    error = F.when(known, F.struct("ds", F.round(F.col("sold") - F.col("forecast"), 6).alias("error"), "spread"))
    per_sku = days.groupBy("stock_code").agg(F.sort_array(F.collect_list(error)).alias("all"), F.max(F.struct("ds", "forecast"))["forecast"].alias("next")).withColumn(
        "errors", F.size("all").cast("long")).withColumn("early", F.slice("all", F.lit(1), F.floor(F.col("errors") * 17 / 20).cast("int")))

    def buffer(errors: Column) -> Column:
        n = F.size(errors)
        place = F.floor((service_pct * (n + 1) + 99) / 100).cast("int")
        return F.when(place <= n, F.greatest(F.get(F.sort_array(errors["error"]), place - 1), F.lit(0.0)))

    later = F.slice("all", F.size("early") + 1, F.size("all") + 1)["error"]
    met = lambda limit: 100.0 * F.size(F.filter("later", lambda e: e <= limit)) / F.size("later")
    found = per_sku.select("stock_code", "errors", "next", buffer(F.col("all")).alias("safety_stock"), buffer(F.col("early")).alias("early_buffer"),
                           (SERVICE_Z * F.get("early", F.size("early") - 1)["spread"] * math.sqrt(lead_time)).alias("formula"), later.alias("later"))
    checked = F.col("early_buffer").isNotNull()
    return found.filter(F.col("safety_stock").isNotNull()).select(
        "stock_code", "errors", "safety_stock", (F.col("safety_stock") + F.col("next")).alias("reorder_point"),
        F.when(checked, met(F.col("early_buffer"))).alias("met_pct"), F.when(checked, met(F.col("formula"))).alias("formula_met_pct"))


def latest_stock_counts(counts: DataFrame) -> DataFrame:
    """The latest count per SKU (ties to the larger count id), ignoring null figures.

    ``max`` of a ``(counted_at, count_id, on_hand)`` struct picks the latest
    count; it is associative and idempotent, so partial aggregation makes a
    heavily counted SKU cheap and the result does not depend on arrival order.
    """
    latest = (
        counts.filter(F.col("on_hand").isNotNull() & F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.max(F.struct("counted_at", "count_id", "on_hand")).alias("c"))
    )
    return latest.select(
        "stock_code",
        F.col("c.count_id").alias("count_id"),
        F.col("c.counted_at").cast("timestamp_ntz").alias("counted_at"),
        F.col("c.on_hand").alias("on_hand"),
    )
