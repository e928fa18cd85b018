"""Management summary sentences and export-ready display tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.inventory import LEAD_TIME_DAYS


def _sentence(df: DataFrame, line_no: int, topic: str, text) -> DataFrame:
    return df.select(F.lit(line_no).alias("line_no"), F.lit(topic).alias("topic"), text.alias("text"))


def executive_summary(profile: DataFrame, risk_counts: DataFrame, overview: DataFrame, vip: DataFrame,
                      share: DataFrame, lead_time: int = LEAD_TIME_DAYS, service_z: float = 1.65) -> DataFrame:
    """What to know and do first: sales, stock, prices, best customers, reviews, and the data behind them.

    Each input is a one-row table (``vip`` may be empty, which drops the line
    on best customers); each line is one ``format_string`` over it.
    """
    lines = [
        (profile, "sales", F.format_string(
            "Revenue: %s, earned with %s products and %s customers (first sale %s, last sale %s).",
            or_na(F.format_number(F.rint(F.col("total_revenue").cast("double")), 0)),
            F.format_number("n_products", 0), F.format_number("n_customers", 0), or_na("first_date"), or_na("last_date"))),
        (risk_counts, "stock", F.format_string(
            "Reorder now: %d products. Sell down: %d. Leave as they are: %d. Deliveries take %d days; safety factor %s.",
            "understocked", "overstocked", F.col("skus_analysed") - F.col("understocked") - F.col("overstocked"),
            F.lit(lead_time), F.lit(str(service_z)))),
        (overview, "prices", F.format_string(
            "Proposed price moves: %s%% at the lowest, %s%% at the highest. Too little price history: %d products.",
            or_na("min_change_pct", "%+.0f"), or_na("max_change_pct", "%+.0f"), F.col("skus_priced") - F.col("with_elasticity"))),
        (vip, "customers", F.format_string(
            "Look after these first: %d customers who have each spent %s on average.",
            "customers", F.format_number(F.rint("avg_monetary"), 0))),
        (share, "reviews", F.format_string("Happy reviewers: %d in %d (%s).", "positive", "reviews", or_na("positive_pct", "%.0f%%"))),
        (profile, "data", F.format_string(
            "Lines used: %s. Lines left out: %s. Bulk quantities lowered: %s.",
            F.format_number("rows_after_cleaning", 0), F.format_number("rows_removed", 0), F.format_number("anomalies_capped", 0))),
    ]
    parts = [_sentence(table, number, topic, text) for number, (table, topic, text) in enumerate(lines, 1)]
    return reduce(DataFrame.unionByName, parts)


def shorten(col, width: int):
    """Text cut to ``width`` characters with an ellipsis when longer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 1), F.lit("…"))).otherwise(c)


def or_na(col, fmt: str = "%s"):
    """Formatted text, or 'n/a' for null (``format_string`` would print null as text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_string(fmt, c))


def signed_percent(col):
    return or_na(col, "%+.0f%%")


STATUS_LABELS = {"understock": "Understock risk", "overstock": "Overstock risk", "healthy": "Healthy"}
ACTION_LABELS = {"decrease": "Lower", "increase": "Raise", "hold": "Keep", "insufficient_data": "Keep: price never varied enough"}
PERSONA_LABELS = {"vip": "Top spenders", "loyal": "Regulars", "at_risk": "Drifting away", "occasional": "Now and then"}


def _label(col, labels: dict[str, str]):
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(mapping[F.col(col)], F.col(col))


def display_tables(inventory: DataFrame, pricing: DataFrame, personas: DataFrame, scored: DataFrame,
                   width: int = 24) -> DataFrame:
    """One text table of display rows: (table, key, columns as a string map)."""
    inv = inventory.select(
        F.lit("inventory_plan").alias("table"),
        F.col("stock_code").alias("key"),
        F.create_map(
            F.lit("description"), shorten("description", width),
            F.lit("forecast_per_day"), or_na("forecast_daily_demand", "%.1f"),
            F.lit("safety_stock"), F.format_number("safety_stock", 0),
            F.lit("reorder_point"), F.format_number("reorder_point", 0),
            F.lit("days_of_cover"), or_na("days_of_cover", "%.1f"),
            F.lit("status"), _label("status", STATUS_LABELS),
        ).alias("values"),
    )
    price = pricing.select(
        F.lit("pricing_plan").alias("table"),
        F.concat_ws("/", F.col("product_rank").cast("string"), "stock_code").alias("key"),
        F.create_map(
            F.lit("description"), shorten("description", width),
            F.lit("current_price"), F.format_number(F.col("current_price").cast("double"), 2),
            F.lit("elasticity"), or_na("elasticity", "%.2f"),
            F.lit("change"), signed_percent("change_pct"),
            F.lit("new_price"), F.format_number(F.col("recommended_price").cast("double"), 2),
            F.lit("action"), _label("action", ACTION_LABELS),
        ).alias("values"),
    )
    seg = personas.select(
        F.lit("segment_personas").alias("table"),
        F.col("segment").cast("string").alias("key"),
        F.create_map(
            F.lit("persona"), _label("persona", PERSONA_LABELS),
            F.lit("customers"), F.format_number("customers", 0),
            F.lit("avg_recency_days"), or_na("avg_recency_days", "%.1f"),
            F.lit("avg_frequency"), or_na("avg_frequency", "%.1f"),
            F.lit("avg_spend"), F.format_number(F.rint("avg_monetary"), 0),
        ).alias("values"),
    )
    rev = scored.select(
        F.lit("review_sentiment").alias("table"),
        F.col("review_id").cast("string").alias("key"),
        F.create_map(
            F.lit("product"), F.coalesce(F.col("stock_code"), F.lit("n/a")),
            F.lit("score"), F.format_string("%.3f", "compound"),
            F.lit("sentiment"), F.col("sentiment"),
        ).alias("values"),
    )
    return inv.unionByName(price).unionByName(seg).unionByName(rev)
