"""Cancellations find their sale, and a stock count is ordered for once."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

from shelfwise.operators.cancellations import cancelled_sales
from shelfwise.operators.inventory import place_orders, purchase_orders
from tests.rows import raw_lines


def _pairs(df) -> Counter:
    return Counter((r.invoice_no, r.cancelled_ts and r.cancelled_ts.minute, r.sale_invoice_no) for r in df.collect())


def _taken_in_turn(rows) -> Counter:
    """Cancellations in time order each take the latest free sale of their code."""
    minute = lambda r: int(r["invoice_date"].split(":")[1])
    distinct = {(r["invoice_no"], r["stock_code"], minute(r)): r for r in rows}.values()
    free = [r for r in distinct if r["quantity"] > 0]
    out = Counter()
    for c in sorted((r for r in distinct if r["quantity"] < 0), key=lambda r: (minute(r), r["invoice_no"])):
        fitting = [s for s in free if s["stock_code"] == c["stock_code"] and minute(s) <= minute(c)]
        sale = max(fitting, key=lambda s: (minute(s), s["invoice_no"]), default=None)
        if sale:
            free.remove(sale)
        out[c["invoice_no"], minute(c), sale and sale["invoice_no"]] += 1
    return out


def test_pairs_equal_taking_sales_one_by_one(spark):
    draw = random.Random(5)
    rows = []
    for i in range(300):
        back = draw.random() < 0.5
        rows.append({"invoice_no": f"C{i:03}" if back else f"{i:03}", "quantity": -2 if back else 2,
                     "stock_code": draw.choice("ABC"), "invoice_date": f"1/2/2024 10:{draw.randrange(60):02}"})
    rows += rows[:20]
    assert _pairs(cancelled_sales(raw_lines(spark, rows))) == _taken_in_turn(rows)


def test_what_fits_no_sale(spark):
    sale = {"invoice_no": "1", "quantity": 3, "invoice_date": "1/2/2024 10:05"}
    back = {**sale, "invoice_no": "C2", "quantity": -3, "invoice_date": "1/2/2024 10:06"}
    odd = [{**back, "invoice_no": "C3", "quantity": -2}, {**back, "invoice_no": "C4", "invoice_date": "N/A"},
           {**back, "invoice_no": "C5", "unit_price": float("nan")}, {**back, "invoice_no": "C6", "stock_code": None},
           {**back, "invoice_no": "C7", "invoice_date": "1/2/2024 10:04"}, {**back, "invoice_no": "C8", "customer_id": None}]
    got = {r.invoice_no: r.sale_invoice_no for r in cancelled_sales(raw_lines(spark, [sale, back, *odd])).collect()}
    assert got == {"C2": "1", "C3": None, "C4": None, "C5": None, "C6": None, "C7": None}
    assert cancelled_sales(raw_lines(spark, [])).count() == 0


def test_a_count_is_ordered_for_once(spark):
    path = tempfile.mkdtemp() + "/orders"
    plan = spark.createDataFrame([("A", 336), ("B", 10), ("C", 5), ("D", 4)], "stock_code string, reorder_point long")
    counts = "SELECT * FROM VALUES ('A', TIMESTAMP_NTZ'2024-01-02 08:00', 300L), ('B', TIMESTAMP_NTZ'2024-01-02 08:00', 10L), ('C', TIMESTAMP_NTZ'2024-01-03 08:00', -1L) t(stock_code, counted_at, on_hand)"
    orders = purchase_orders(plan, spark.sql(counts))
    for _ in range(2):
        place_orders(spark, path, orders)
        assert {(r.stock_code, r.order_units) for r in spark.read.parquet(path).collect()} == {("A", 36), ("C", 6)}
        assert spark.read.parquet(path).count() == 2
