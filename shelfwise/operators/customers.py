"""Customer recency, frequency and spend (RFM), scaling, k-means segments and personas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_even
from shelfwise.operators.clustering import fit_centres
from shelfwise.operators.joins import broadcast_bounded, join_per_key
from shelfwise.session import ensure_checkpoint_dir

DEFAULT_K = 4
DEFAULT_STARTS = 10
DEFAULT_SEED = 42
MAX_ITER = 300

VIP, LOYAL, AT_RISK, OCCASIONAL = "vip", "loyal", "at_risk", "occasional"
MEASURES = ("recency", "frequency", "monetary")
Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary")


def customer_rfm(tx: DataFrame) -> DataFrame:
    """Per customer: whole days since the last purchase, distinct invoices and total revenue.

    Recency is measured against a snapshot one day after the latest line,
    counting whole 24-hour periods, so it is at least 1. The per-customer
    totals are checkpointed: the snapshot and all later steps read them, not
    the lines.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    totals = tx.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.countDistinct("invoice_no").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    ).checkpoint().filter(F.col("customer_id").isNotNull())
    snapshot = totals.select(F.max("last_ts") + F.expr("INTERVAL 1 DAY")).scalar()
    return totals.select(
        "customer_id",
        F.timestamp_diff("DAY", F.col("last_ts"), snapshot).cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"),
    )


REPEAT_WINDOWS = (30, 60, 90)


def repeat_purchase_rate(tx: DataFrame, windows=REPEAT_WINDOWS) -> DataFrame:
    """Share of customers who buy again within each window of days after their first purchase.

    A repeat is an invoice whose first line comes later than the customer's
    first purchase, by at most the window (30 days and an hour is not within
    30 days). A window counts only customers whose first purchase lies at
    least that long before the latest line; the others can still come back.
    Invoices are checkpointed with their first time, and the first purchase
    joins back through a salted join, so a customer with a huge number of
    invoices is spread over several tasks.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    invoices = tx.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("ts"), F.max("invoice_ts").alias("last_ts")
    ).checkpoint()
    first = invoices.groupBy("customer_id").agg(F.min("ts").alias("first_ts"))
    second = (
        join_per_key(invoices, first, ["customer_id"], "inner", salt_columns=["invoice_no"])
        .groupBy("customer_id", "first_ts")
        .agg(F.min(F.when(F.col("ts") > F.col("first_ts"), F.col("ts"))).alias("second_ts"))
    )
    latest = invoices.select(F.max("last_ts")).scalar()
    ends = F.explode(F.array(*[
        F.struct(F.lit(int(w)).alias("window_days"), (F.col("first_ts") + F.expr(f"INTERVAL {int(w)} DAY")).alias("end"))
        for w in windows
    ]))
    per_window = second.select("second_ts", ends.alias("w")).groupBy("w.window_days").agg(
        F.count_if(F.col("w.end") <= latest).alias("customers"),
        F.count_if((F.col("w.end") <= latest) & (F.col("second_ts") <= F.col("w.end"))).alias("repeat_customers"),
    )
    return per_window.select(
        "window_days",
        "customers",
        "repeat_customers",
        F.when(F.col("customers") > 0, F.col("repeat_customers") * 100.0 / F.col("customers")).alias("repeat_pct"),
    )


def scaled_rfm(rfm: DataFrame) -> DataFrame:
    """ln(1 + max(v, 0)) of each measure, centred and scaled by the population deviation.

    A measure with no spread scales to 0. The means and deviations are one
    global aggregate read back as scalar subqueries.
    """
    logs = rfm.select(
        "customer_id",
        *[F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(f"x_{m}") for m in MEASURES],
    )
    stats = logs.agg(
        *[F.avg(f"x_{m}").alias(f"mean_{m}") for m in MEASURES],
        *[F.stddev_pop(f"x_{m}").alias(f"std_{m}") for m in MEASURES],
    )
    cols = ["customer_id"]
    for m in MEASURES:
        mean = stats.select(f"mean_{m}").scalar()
        std = stats.select(f"std_{m}").scalar()
        z = F.when(std > 0, (F.col(f"x_{m}") - mean) / std).otherwise(F.lit(0.0))
        cols.append(z.alias(f"z_{m}"))
    return logs.select(*cols)


def fit_segments(scaled: DataFrame, k: int = DEFAULT_K, starts: int = DEFAULT_STARTS, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITER):
    """Best of ``starts`` k-means fits (lowest within-segment sum of squares), the same for any partitioning.

    Returns ``(centres, points)``: the centres in ascending order, and the
    customers with their coordinates ``at``, persisted for reuse.
    """
    points = scaled.select("customer_id", F.array(*Z_COLUMNS).alias("at")).persist()
    centres = fit_centres(points, "customer_id", k, starts, seed, max_iter)
    return sorted(tuple(float(x) for x in c) for c in centres), points


def assign_segments(centres, points: DataFrame) -> DataFrame:
    """The segment of each customer: the number of the nearest centre, ties to the first."""
    def distance(centre) -> Column:
        return sum((F.get("at", F.lit(i)) - F.lit(x)) ** 2 for i, x in enumerate(centre))

    nearest = F.least(*[F.struct(distance(c).alias("d"), F.lit(i).alias("segment")) for i, c in enumerate(centres)]) if len(centres) > 1 else F.struct(F.lit(0).alias("segment"))
    return points.select("customer_id", nearest["segment"].alias("segment"))


def customer_segments(rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Customer RFM measures with the segment of each customer."""
    return rfm.join(segments, "customer_id").select("customer_id", *MEASURES, "segment")


def segment_centroids(scaled: DataFrame, segments: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per segment: members, centre in scaled space and within-segment sum of squares."""
    joined = scaled.join(segments, "customer_id")
    centres = joined.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        *[F.avg(z).alias(f"c_{z[2:]}") for z in Z_COLUMNS],
    )
    dist = sum((F.col(z) - F.col(f"c_{z[2:]}")) ** 2 for z in Z_COLUMNS)
    cost = joined.join(broadcast_bounded(centres, k), "segment").groupBy("segment").agg(F.sum(dist).alias("cost"))
    return centres.join(cost, "segment").select(
        F.col("segment").cast("int"), "customers", "c_recency", "c_frequency", "c_monetary", "cost"
    )


def segment_personas(segmented: DataFrame) -> DataFrame:
    """Per segment: size, mean measures (1 place) and persona.

    The highest mean spend is 'vip', the highest mean frequency 'loyal' unless
    it is the same segment, and the highest mean recency 'at_risk',
    overwriting either; others are 'occasional'. Means are compared
    unrounded and ties go to the lowest segment id. The rankings run over
    one row per segment.
    """
    summary = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
    )
    def top(col):
        return F.row_number().over(Window.orderBy(F.desc(col), F.asc("segment"))) == 1

    ranked = (
        summary.withColumn("_vip", top("mean_monetary"))
        .withColumn("_loyal", top("mean_frequency"))
        .withColumn("_risk", top("mean_recency"))
    )
    persona = (
        F.when(F.col("_risk"), F.lit(AT_RISK))
        .when(F.col("_vip"), F.lit(VIP))
        .when(F.col("_loyal"), F.lit(LOYAL))
        .otherwise(F.lit(OCCASIONAL))
    )
    return ranked.select(
        F.col("segment").cast("int"),
        "customers",
        half_even("mean_recency", 1).alias("avg_recency_days"),
        half_even("mean_frequency", 1).alias("avg_frequency"),
        half_even("mean_monetary", 1).alias("avg_monetary"),
        persona.alias("persona"),
    )


def segment_share(personas: DataFrame) -> DataFrame:
    """Each segment's percent of all customers (one row per segment, so a small window)."""
    total = F.sum("customers").over(Window.partitionBy())
    return personas.select(
        "segment", "persona", "customers", (F.col("customers") * 100.0 / total).alias("share_pct")
    )


def vip_segment(personas: DataFrame) -> DataFrame:
    """Size and mean spend of the VIP segment; no row when none is VIP."""
    return personas.filter(F.col("persona") == VIP).select("segment", "customers", "avg_monetary").limit(1)


def rule_based_segments(rfm: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Stand-in segments ``customer_id mod k`` for reproducible checks downstream of clustering."""
    return rfm.select("customer_id", *MEASURES, F.pmod(F.col("customer_id"), F.lit(k)).cast("int").alias("segment"))
