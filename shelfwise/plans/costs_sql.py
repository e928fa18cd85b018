"""DuckDB SQL stating what the jobs on purchase costs, pooled elasticity and forecast errors return.

Written over the same views as ``jobs_sql``, and ``supplier_offers``.
"""

from shelfwise.plans.jobs_sql import CATALOGUE_INVENTORY_PLAN_SQL, CLEANED_LINES_CTE, CURRENT_PRICE_SQL, CURRENT_STOCK_ON_HAND_SQL, PURCHASE_ORDERS_SQL, WEEKLY_PRICE_QUANTITY_SQL

_USABLE = "(SELECT * FROM supplier_offers WHERE unit_cost > 0 AND isfinite(unit_cost))"

PRODUCT_MARGIN_SQL = CLEANED_LINES_CTE + f"""
days AS (SELECT DISTINCT stock_code, CAST(invoice_ts AS DATE) AS ds FROM cleaned WHERE stock_code IS NOT NULL),
in_force AS (
    SELECT d.stock_code, d.ds, o.unit_cost, row_number() OVER (PARTITION BY d.stock_code, d.ds, o.supplier ORDER BY o.valid_from DESC, o.offer_id DESC) AS r
    FROM days d JOIN {_USABLE} o ON o.stock_code = d.stock_code AND o.valid_from <= d.ds
),
day_cost AS (SELECT stock_code, ds, min(unit_cost) AS unit_cost FROM in_force WHERE r = 1 GROUP BY ALL),
sums AS (
    SELECT t.stock_code, CAST(date_trunc('month', t.invoice_ts) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
           CAST(coalesce(sum(revenue) FILTER (unit_cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS costed_revenue, coalesce(sum(quantity * unit_cost), 0) AS cost
    FROM cleaned t LEFT JOIN day_cost c ON c.stock_code = t.stock_code AND c.ds = CAST(t.invoice_ts AS DATE)
    WHERE t.stock_code IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(costed_revenue AS DOUBLE) - cost AS margin,
       CASE WHEN costed_revenue > 0 THEN 100 * (CAST(costed_revenue AS DOUBLE) - cost) / CAST(costed_revenue AS DOUBLE) END AS margin_pct
FROM sums
"""

_CURRENT_OFFERS = f"""(
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code, supplier ORDER BY valid_from DESC, offer_id DESC) AS r
        FROM {_USABLE} WHERE valid_from <= (SELECT CAST(max(invoice_ts) AS DATE) FROM ({CLEANED_LINES_CTE} x AS (SELECT 1) SELECT * FROM cleaned)))
    WHERE r = 1)"""

STOCK_VALUATION_SQL = f"""
SELECT s.stock_code, s.on_hand, c.unit_cost, s.on_hand * c.unit_cost AS stock_value, s.on_hand * c.unit_cost * 0.2::DOUBLE AS holding_cost,
       CASE WHEN p.stock_code IS NOT NULL THEN greatest(0, s.on_hand - 45 * p.forecast_daily_demand) END AS excess_units,
       CASE WHEN p.stock_code IS NOT NULL THEN greatest(0, s.on_hand - 45 * p.forecast_daily_demand) END * c.unit_cost AS excess_value
FROM ({CURRENT_STOCK_ON_HAND_SQL}) s
LEFT JOIN (SELECT stock_code, min(unit_cost) AS unit_cost FROM {_CURRENT_OFFERS} GROUP BY stock_code) c ON c.stock_code = s.stock_code
LEFT JOIN ({CATALOGUE_INVENTORY_PLAN_SQL}) p ON p.stock_code = s.stock_code
WHERE s.on_hand > 0
"""

SUPPLIER_RECOMMENDATIONS_SQL = f"""
WITH candidates AS (
    SELECT o.stock_code, o.order_units, c.supplier, c.offer_id, c.lead_days, greatest(o.order_units, coalesce(c.min_units, 0)) AS buy_units,
           greatest(o.order_units, coalesce(c.min_units, 0)) * c.unit_cost AS order_cost,
           p.forecast_daily_demand = 0 OR c.lead_days <= o.on_hand / p.forecast_daily_demand AS in_time
    FROM ({PURCHASE_ORDERS_SQL}) o LEFT JOIN (SELECT * FROM {_CURRENT_OFFERS} WHERE lead_days >= 0) c ON c.stock_code = o.stock_code
    LEFT JOIN ({CATALOGUE_INVENTORY_PLAN_SQL}) p ON p.stock_code = o.stock_code
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY in_time DESC, CASE WHEN in_time THEN order_cost ELSE lead_days END, order_cost, lead_days, supplier) AS r
    FROM candidates
)
SELECT stock_code, order_units, supplier, offer_id, lead_days, CASE WHEN supplier IS NOT NULL THEN buy_units END AS buy_units, order_cost,
       CASE WHEN supplier IS NOT NULL THEN in_time END AS in_time
FROM ranked WHERE r = 1
"""

POOLED_ELASTICITY_SQL = f"""
WITH points AS (SELECT stock_code, price, ln(price) AS x, ln(CAST(greatest(units, 1) AS DOUBLE)) AS y FROM ({WEEKLY_PRICE_QUANTITY_SQL})),
sku AS (SELECT stock_code, count(*) AS weeks, avg(x) AS mx, avg(y) AS my, coalesce(stddev_samp(price), 0) > 0.01 AS moves FROM points GROUP BY stock_code),
slopes AS (
    SELECT stock_code, weeks, sum((x - mx) * (y - my)) / sum((x - mx) ** 2) AS b, sum((x - mx) ** 2) AS s
    FROM points JOIN sku USING (stock_code) WHERE moves GROUP BY ALL
),
residuals AS (SELECT sum((y - my - b * (x - mx)) ** 2) AS r FROM points JOIN sku USING (stock_code) JOIN slopes USING (stock_code)),
pool AS (SELECT count(*) AS k, sum(s * b) / sum(s) AS mu, CASE WHEN sum(weeks - 2) > 0 THEN (SELECT r FROM residuals) / sum(weeks - 2) END AS s2 FROM slopes),
between_skus AS (
    SELECT greatest(0, (sum(s / s2 * (b - mu) ** 2) - any_value(k) + 1) / (sum(s / s2) - sum((s / s2) ** 2) / sum(s / s2))) AS t2
    FROM slopes, pool WHERE s2 > 0 AND k > 1
),
found AS (
    SELECT sku.stock_code, CAST(sku.weeks AS BIGINT) AS weeks, b AS own_slope,
           CASE WHEN b IS NULL THEN mu WHEN k = 1 OR s2 IS NULL OR s2 = 0 THEN b ELSE mu + (b - mu) * t2 / (t2 + s2 / s) END AS elasticity
    FROM sku LEFT JOIN slopes USING (stock_code) CROSS JOIN pool LEFT JOIN between_skus ON true
)
SELECT *, CASE WHEN elasticity IS NULL THEN 'insufficient_data' WHEN round_even(elasticity * 100, 0) < -100 THEN 'decrease'
               WHEN round_even(elasticity * 100, 0) < -20 THEN 'increase' ELSE 'hold' END AS action,
       CASE WHEN round_even(elasticity * 100, 0) < -100 THEN -3.0 WHEN round_even(elasticity * 100, 0) < -20 THEN 2.0 ELSE 0.0 END AS change_pct
FROM found
"""

CLEARANCE_PRICES_SQL = f"""
WITH over_stock AS (
    SELECT v.stock_code, v.on_hand, c.current_price, v.unit_cost, CAST(c.current_price AS DOUBLE) AS p, e.elasticity AS e, 45 * f.forecast_daily_demand AS n
    FROM ({STOCK_VALUATION_SQL}) v JOIN ({CURRENT_PRICE_SQL}) c USING (stock_code) LEFT JOIN ({POOLED_ELASTICITY_SQL}) e USING (stock_code)
    JOIN ({CATALOGUE_INVENTORY_PLAN_SQL}) f USING (stock_code)
    WHERE v.excess_units > 0 AND v.unit_cost IS NOT NULL
),
priced AS (SELECT *, CASE WHEN n > 0 AND e < 0 THEN least(p, greatest(unit_cost, p * (on_hand / n) ** (1 / e))) ELSE p END AS clearance_price FROM over_stock)
SELECT stock_code, on_hand, current_price, unit_cost, clearance_price, CASE WHEN clearance_price = p THEN n ELSE n * (clearance_price / p) ** e END AS expected_units
FROM priced
"""

SAFETY_STOCK_FROM_ERRORS_SQL = CLEANED_LINES_CTE + """
numbered AS (SELECT *, row_number() OVER w AS day, count(*) OVER (PARTITION BY stock_code) AS days, stddev_samp(units) OVER w AS spread FROM sku_series WINDOW w AS (PARTITION BY stock_code ORDER BY ds)),
f0 AS (SELECT a.stock_code, a.day, a.days, a.spread, list(CAST(b.units AS DOUBLE) ORDER BY b.day) AS u FROM numbered a JOIN numbered b ON a.stock_code = b.stock_code AND b.day BETWEEN a.day - 6 AND a.day WHERE a.day >= 44 OR a.day = a.days GROUP BY ALL),
f1 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f0),
f2 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f1),
f3 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f2),
f4 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f3),
f5 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f4),
f6 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f5),
f7 AS (SELECT * REPLACE (list_append(u, list_sum(u[-7:]) / 7) AS u) FROM f6),
forecasts AS (SELECT stock_code, day, days, spread, list_sum(u[-7:]) AS forecast FROM f7),
errors AS (
    SELECT f.stock_code, f.day, f.spread, round(sum(n.units) - f.forecast, 6) AS error
    FROM forecasts f JOIN numbered n ON n.stock_code = f.stock_code AND n.day BETWEEN f.day + 1 AND f.day + 7
    WHERE f.day >= 44 AND f.day + 7 <= f.days GROUP BY f.stock_code, f.day, f.spread, f.forecast
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day) AS r, count(*) OVER (PARTITION BY stock_code) AS n FROM errors),
per_sku AS (
    SELECT stock_code, any_value(n) AS n, list(error ORDER BY error) AS every, list(error ORDER BY error) FILTER (r <= n * 17 // 20) AS early,
           list(error) FILTER (r > n * 17 // 20) AS later, arg_max(spread, day) FILTER (r <= n * 17 // 20) AS spread
    FROM ranked GROUP BY stock_code
),
buffers AS (
    SELECT *, CASE WHEN (19 * (n + 1) + 19) // 20 <= n THEN greatest(0, every[(19 * (n + 1) + 19) // 20]) END AS safety_stock,
           CASE WHEN (19 * (len(early) + 1) + 19) // 20 <= len(early) THEN greatest(0, early[(19 * (len(early) + 1) + 19) // 20]) END AS first_buffer
    FROM per_sku
)
SELECT b.stock_code, CAST(n AS BIGINT) AS errors, safety_stock, safety_stock + f.forecast AS reorder_point,
       CASE WHEN first_buffer IS NOT NULL THEN 100.0 * len(list_filter(later, lambda e: e <= first_buffer)) / len(later) END AS met_pct,
       CASE WHEN first_buffer IS NOT NULL THEN 100.0 * len(list_filter(later, lambda e: e <= 1.65 * b.spread * sqrt(7))) / len(later) END AS formula_met_pct
FROM buffers b JOIN forecasts f ON f.stock_code = b.stock_code AND f.day = f.days WHERE safety_stock IS NOT NULL
"""
