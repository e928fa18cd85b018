"""Retail sales analytics on Spark.

From a table of invoice lines the jobs clean and profile sales, forecast
daily demand per product, derive safety stock and reorder points, estimate
price elasticity and recommend price changes, segment customers by recency,
frequency and spend, score review sentiment and summarise the results. Every
step is a DataFrame operator, so it runs across a whole catalogue.
"""

__version__ = "0.1.0"
