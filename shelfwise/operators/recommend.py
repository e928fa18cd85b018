"""Products to recommend to each customer, from what all customers bought.

A factor model (implicit alternating least squares) describes every customer and
product by a few numbers, learned from how many invoices of a customer hold a
product. A product's score for a customer is the product of their factors.
Scores are computed block by block, each keeping only its best products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir, ship_package

RANK, ITERATIONS, REGULARISATION, CONFIDENCE = 8, 12, 0.5, 1.0
DEFAULT_RECOMMENDATIONS = 5
#: Customers and products that one task scores against each other.
BLOCK_ROWS = 4_096


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of a column, numbered from 0 in ascending order without passing through one task.

    Values are sorted in ranges; a number is the count of values in earlier ranges plus the place in its own.
    """
    ensure_checkpoint_dir(values.sparkSession)
    rows = values.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint().withColumn("_range", F.shiftright("_row", 33))
    ranges = rows.groupBy("_range").agg(F.min("_row").alias("_low"), F.count(F.lit(1)).alias("_n"))
    shift = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n") - F.col("_low")  # one row for each partition
    return rows.join(ranges.select("_range", shift.alias("_shift")), "_range").select(column, (F.col("_row") + F.col("_shift")).cast("int").alias(name))


def _blocks(rows: DataFrame) -> int:
    return max(1, -(-rows.count() // BLOCK_ROWS))


def _best_in_block(n: int):
    def best(customers: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        if not len(customers) or not len(products):
            return pd.DataFrame({"user": [], "item": [], "score": []})
        products = products.sort_values("item")
        items = products["item"].to_numpy()
        scores = np.stack(customers["factors"].to_list()).astype(float) @ np.stack(products["factors"].to_list()).astype(float).T
        for row, bought in zip(scores, customers["bought"]):
            at = np.searchsorted(items, bought)
            at = at[at < len(items)]
            row[at[np.isin(items[at], bought)]] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        found = pd.DataFrame({"user": np.repeat(customers["user"].to_numpy(), top.shape[1]), "item": items[top].ravel(), "score": np.take_along_axis(scores, top, axis=1).ravel()})
        return found[np.isfinite(found["score"])]

    return best


def product_recommendations(lines: DataFrame, n: int = DEFAULT_RECOMMENDATIONS, seed: int = 42) -> DataFrame:
    """The ``n`` products that suit each customer best among those the customer has not bought.

    ``lines`` has ``customer_id``, ``stock_code`` and ``invoice_no``; lines
    without a customer or code are ignored. A product counts once per invoice.
    Ties go to the smaller code. A customer who has bought everything gets no
    row. The catalogue may be large: customers meet products in blocks, and each
    block passes on only its best.
    """
    spark = lines.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    bought = lines.where("customer_id is not null and stock_code is not null").groupBy("customer_id", "stock_code").agg(
        F.countDistinct("invoice_no").alias("orders")).checkpoint()
    users, items = numbered(bought, "customer_id", "user").checkpoint(), numbered(bought, "stock_code", "item").checkpoint()
    result = "user int, item int, score double"
    ratings = bought.join(users, "customer_id").join(items, "stock_code").select("user", "item", F.log1p("orders").alias("rating")).checkpoint()
    if ratings.isEmpty():
        return spark.createDataFrame([], "customer_id long, recommendation_rank int, stock_code string, score double")
    model = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating").fit(ratings)
    own = ratings.groupBy("user").agg(F.sort_array(F.collect_list("item")).alias("bought"))
    user_blocks, item_blocks = _blocks(users), _blocks(items)
    customers = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("factors")).join(own, "user").select(
        "*", F.pmod("user", F.lit(user_blocks)).alias("u"), F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("i"))
    products = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("factors")).select(
        "*", F.pmod("item", F.lit(item_blocks)).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("u"))
    best = customers.groupBy("u", "i").cogroup(products.groupBy("u", "i")).applyInPandas(_best_in_block(n), result)
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    top = best.withColumn("recommendation_rank", rank.cast("int")).where(F.col("recommendation_rank") <= n)
    return top.join(users, "user").join(items, "item").select("customer_id", "recommendation_rank", "stock_code", "score")


def last_invoice_hits(lines: DataFrame, n: int = DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """How often recommendations name a product of the customer's next order, beside the ``n`` bestsellers.

    Each customer's last invoice is held out, and everything learned from the
    rest. Only products count that the customer had not bought before. One row:
    ``customers`` with such a product, ``hits`` and ``bestseller_hits``.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    items = lines.where("customer_id is not null and stock_code is not null").groupBy("customer_id", "invoice_no", "stock_code").agg(F.max("invoice_ts").alias("ts")).checkpoint()
    last = items.groupBy("customer_id").agg(F.max(F.struct("ts", "invoice_no"))["invoice_no"].alias("last_invoice"))
    split = items.join(last, "customer_id")
    past = split.where("invoice_no != last_invoice").select("customer_id", "invoice_no", "stock_code").checkpoint()
    known = past.select("customer_id", "stock_code").distinct()
    new = split.where("invoice_no = last_invoice").select("customer_id", "stock_code").join(known, ["customer_id", "stock_code"], "left_anti")
    new = new.join(past.select("customer_id").distinct(), "customer_id", "left_semi").checkpoint()
    # A customer's bestsellers are those not bought yet, so that both lists are alike.
    sold = past.groupBy("stock_code").agg(F.countDistinct("customer_id", "invoice_no").alias("orders"))
    popular = new.join(sold, "stock_code")
    place = known.join(sold, "stock_code").select("customer_id", "orders", "stock_code")
    better = popular.join(place.withColumnsRenamed({"orders": "o", "stock_code": "s"}), "customer_id", "left").groupBy("customer_id", "stock_code", "orders").agg(
        F.count_if((F.col("o") > F.col("orders")) | ((F.col("o") == F.col("orders")) & (F.col("s") < F.col("stock_code")))).alias("owned_before"))
    overall = sold.withColumn("place", F.row_number().over(Window.orderBy(F.desc("orders"), "stock_code"))).select("stock_code", "place")
    popular_hits = better.join(overall, "stock_code").where(F.col("place") - F.col("owned_before") <= n).select("customer_id").distinct().withColumn("popular", F.lit(1))
    hits = new.join(product_recommendations(past, n), ["customer_id", "stock_code"]).select("customer_id").distinct().withColumn("hit", F.lit(1))
    return new.select("customer_id").distinct().join(hits, "customer_id", "left").join(popular_hits, "customer_id", "left").agg(
        F.count(F.lit(1)).alias("customers"), F.count("hit").alias("hits"), F.count("popular").alias("bestseller_hits"))
