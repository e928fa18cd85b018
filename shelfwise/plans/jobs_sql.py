"""DuckDB SQL stating what the deterministic jobs in ``jobs`` return.

Each constant is a complete query over views named after the input tables
(``invoice_lines``, ``product_reviews``, ``stock_counts``,
``sentiment_words``) and is written independently of the Spark plans: the
quantile cap reads a sorted list, the sentiment context uses correlated
subqueries and the rolling forecast a recursive CTE. Tests run both and
compare. Rounding is half-even throughout (``round_even``).
"""

# Unicode white space, as Java's (?U)\s sees it.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_ROW_ISSUE = """
    CASE WHEN customer_id IS NULL THEN 'missing_customer'
         WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
         WHEN NOT (coalesce(quantity > 0, false) AND coalesce(unit_price > 0 AND NOT isnan(unit_price), false))
              THEN 'non_positive'
    END"""

CLEANED_LINES_CTE = f"""
WITH raw_issue AS (
    SELECT *, {_ROW_ISSUE} AS issue FROM invoice_lines
),
kept AS (SELECT * EXCLUDE (issue) FROM raw_issue WHERE issue IS NULL),
converted AS (
    SELECT invoice_no, stock_code,
           regexp_replace(coalesce(description, 'nan'), '^{_WS}+|{_WS}+$', '', 'g') AS description,
           CAST(quantity AS BIGINT) AS quantity,
           strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts,
           CAST(unit_price AS DECIMAL(18,4)) AS unit_price,
           CAST(CAST(customer_id AS DECIMAL(38,6)) AS BIGINT) AS customer_id,
           country
    FROM kept
),
lines AS (SELECT DISTINCT * FROM converted),
cap_lists AS (
    SELECT stock_code, count(*) AS n_lines, max(quantity) AS max_quantity,
           list_sort(list(quantity)) AS qs, CAST(0.995 AS DOUBLE) * CAST(count(*) - 1 AS DOUBLE) AS p
    FROM lines WHERE stock_code IS NOT NULL GROUP BY stock_code
),
caps AS (
    SELECT stock_code, n_lines, max_quantity,
           CAST(qs[CAST(floor(p) AS BIGINT) + 1] AS DOUBLE)
             + (p - floor(p)) * (CAST(qs[least(CAST(floor(p) AS BIGINT) + 2, n_lines)] AS DOUBLE)
                                 - CAST(qs[CAST(floor(p) AS BIGINT) + 1] AS DOUBLE)) AS cap
    FROM cap_lists
),
capped AS (
    SELECT l.*, c.cap, coalesce(l.quantity > c.cap, false) AS is_bulk_anomaly,
           CASE WHEN l.quantity > c.cap THEN CAST(round_even(c.cap, 0) AS BIGINT) ELSE l.quantity END
               AS capped_quantity
    FROM lines l LEFT JOIN caps c ON l.stock_code = c.stock_code
),
cleaned AS (
    SELECT invoice_no, stock_code, description, capped_quantity AS quantity, invoice_ts, unit_price,
           customer_id, country, CAST(capped_quantity * unit_price AS DECIMAL(38,4)) AS revenue, is_bulk_anomaly
    FROM capped
),
top5 AS (
    SELECT row_number() OVER (ORDER BY total_units DESC, stock_code, description) AS product_rank,
           stock_code, description, total_units
    FROM (SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS total_units
          FROM cleaned WHERE stock_code IS NOT NULL GROUP BY stock_code, description)
    ORDER BY total_units DESC, stock_code, description LIMIT 5
),
sku_daily AS (
    SELECT stock_code, CAST(invoice_ts AS DATE) AS ds, CAST(sum(quantity) AS BIGINT) AS units
    FROM cleaned WHERE stock_code IS NOT NULL GROUP BY stock_code, CAST(invoice_ts AS DATE)
),
sku_span AS (SELECT stock_code, min(ds) AS f, max(ds) AS l FROM sku_daily GROUP BY stock_code),
sku_series AS (
    SELECT s.stock_code, CAST(g.d AS DATE) AS ds, CAST(coalesce(d.units, 0) AS BIGINT) AS units
    FROM sku_span s,
         LATERAL (SELECT unnest(generate_series(CAST(s.f AS TIMESTAMP), CAST(s.l AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
    LEFT JOIN sku_daily d ON d.stock_code = s.stock_code AND d.ds = CAST(g.d AS DATE)
),
"""


def _features_cte(series: str) -> str:
    """Feature rows (``ff``) over a named daily series CTE."""
    lags = ",\n           ".join(
        f"CAST(lag(units, {k}) OVER (PARTITION BY stock_code ORDER BY ds) AS DOUBLE) AS lag_{k}"
        for k in (1, 2, 3, 7, 14)
    )
    frame = "OVER (PARTITION BY stock_code ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    return f"""
feat AS (
    SELECT stock_code, ds, units, CAST(isodow(ds) - 1 AS INT) AS dow, CAST(day(ds) AS INT) AS day,
           CAST(month(ds) AS INT) AS month,
           {lags},
           CASE WHEN count(units) {frame} = 7 THEN avg(units) {frame} END AS rolling_7
    FROM {series}
),
complete AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS n
    FROM feat WHERE lag_14 IS NOT NULL AND rolling_7 IS NOT NULL
),
ff AS (
    SELECT stock_code, ds, units, dow, day, month, lag_1, lag_2, lag_3, lag_7, lag_14, rolling_7,
           CAST(row_number() OVER (PARTITION BY stock_code ORDER BY ds) AS INT) AS row_no,
           row_number() OVER (PARTITION BY stock_code ORDER BY ds)
               <= floor(CAST(0.85 AS DOUBLE) * CAST(n AS DOUBLE)) AS is_train
    FROM complete WHERE n >= 30
),
elig_series AS (SELECT * FROM {series} WHERE stock_code IN (SELECT stock_code FROM ff)),
baseline AS (
    SELECT stock_code, CAST(count(*) AS INT) AS holdout_rows,
           round_even(sum(abs(units * 7 - round_even(rolling_7 * 7, 0))) / (count(*) * 7.0) * 100, 0) / 100
               AS mae_baseline
    FROM ff WHERE NOT is_train GROUP BY stock_code
),
stats AS (
    SELECT stock_code, CAST(count(*) AS INT) AS days,
           CAST(sum(units) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_units,
           CASE WHEN count(*) > 1 THEN sqrt(greatest(
               CAST(count(*) * sum(CAST(units * units AS HUGEINT)) - sum(CAST(units AS HUGEINT)) * sum(CAST(units AS HUGEINT)) AS DOUBLE)
               / CAST(count(*) * (count(*) - 1) AS DOUBLE), 0)) END AS std_units
    FROM elig_series GROUP BY stock_code
),
last7 AS (
    SELECT stock_code, max(ds) AS last_ds, list(CAST(units AS DOUBLE) ORDER BY ds) AS w
    FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY ds DESC) AS r FROM elig_series)
    WHERE r <= 7 GROUP BY stock_code
),
rec AS (
    WITH RECURSIVE r(stock_code, last_ds, step, w, v) AS (
        SELECT stock_code, last_ds, 0, w, CAST(NULL AS DOUBLE) FROM last7
        UNION ALL
        SELECT stock_code, last_ds, step + 1,
               list_append(w[2:], (CAST(0 AS DOUBLE) + w[1] + w[2] + w[3] + w[4] + w[5] + w[6] + w[7]) / 7.0),
               (CAST(0 AS DOUBLE) + w[1] + w[2] + w[3] + w[4] + w[5] + w[6] + w[7]) / 7.0
        FROM r WHERE step < 14
    )
    SELECT stock_code, CAST(step AS INT) AS step, CAST(last_ds + step AS DATE) AS ds, v AS forecast_units
    FROM r WHERE step >= 1
),
fmean AS (
    SELECT stock_code, round_even(avg(forecast_units) * 10, 0) / 10 AS avg_daily_forecast
    FROM rec GROUP BY stock_code
),
"""


_TOP_SERIES = "top_series AS (SELECT * FROM sku_series WHERE stock_code IN (SELECT stock_code FROM top5)),"
_TOP_FEATURES = CLEANED_LINES_CTE + _TOP_SERIES + _features_cte("top_series")
_ALL_FEATURES = CLEANED_LINES_CTE + _features_cte("sku_series")

_BEST_RANKED = """
best AS (
    SELECT t.stock_code, t.description, t.total_units FROM top5 t
    WHERE t.product_rank = (SELECT min(product_rank) FROM top5 u WHERE u.stock_code = t.stock_code)
),
summary_rm AS (
    SELECT b.stock_code, best.description, best.total_units, b.mae_baseline AS mae_model, b.mae_baseline,
           m.avg_daily_forecast
    FROM baseline b LEFT JOIN fmean m USING (stock_code) LEFT JOIN best USING (stock_code)
),
"""


def _inventory(summary: str, stock: str | None = None, with_description: bool = True) -> str:
    """Stock policy rows (``inv``) from ``stats`` and a summary CTE with ``avg_daily_forecast``."""
    desc = "s.description," if with_description else ""
    proxy = "CAST(round_even(st.mean_units * 21, 0) AS BIGINT)"
    if stock is None:
        stock_expr, join, source = proxy, "", ""
    else:
        stock_expr = f"coalesce(k.on_hand, {proxy})"
        join = f"LEFT JOIN {stock} k ON k.stock_code = st.stock_code"
        source = "CASE WHEN k.on_hand IS NOT NULL THEN 'count' ELSE 'proxy' END AS stock_source,"
    return f"""
inv_base AS (
    SELECT st.stock_code, {desc} st.mean_units AS m, st.std_units AS sd, s.avg_daily_forecast AS f,
           CAST(1.65 AS DOUBLE) * st.std_units * sqrt(CAST(7 AS DOUBLE)) AS safety,
           {source} {stock_expr} AS stock
    FROM stats st JOIN {summary} s ON s.stock_code = st.stock_code {join}
),
inv AS (
    SELECT stock_code, {"description," if with_description else ""}
           round_even(m * 10, 0) / 10 AS avg_daily_demand, f AS forecast_daily_demand,
           CAST(round_even(safety, 0) AS BIGINT) AS safety_stock,
           CAST(round_even(f * 7 + safety, 0) AS BIGINT) AS reorder_point,
           stock AS stock_on_hand, {"stock_source," if stock else ""}
           round_even(CASE WHEN f > 0 THEN CAST(stock AS DOUBLE) / f END * 10, 0) / 10 AS days_of_cover,
           CASE WHEN f <= 0 THEN 'overstock'
                WHEN CAST(stock AS DOUBLE) / f < 7 THEN 'understock'
                WHEN CAST(stock AS DOUBLE) / f > 45 THEN 'overstock'
                ELSE 'healthy' END AS status
    FROM inv_base
)
"""


_LATEST_STOCK = """
latest_stock AS (
    SELECT stock_code, count_id, counted_at, on_hand FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY counted_at DESC, count_id DESC) AS r
        FROM stock_counts WHERE on_hand IS NOT NULL AND stock_code IS NOT NULL)
    WHERE r = 1
),
"""

_PRICING = """
weekly AS (
    SELECT stock_code, CAST(invoice_ts AS DATE) + CAST(6 - (isodow(CAST(invoice_ts AS DATE)) - 1) AS INT) AS week_end,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines,
           CAST(sum(unit_price) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS price
    FROM cleaned WHERE stock_code IS NOT NULL GROUP BY ALL
    HAVING sum(quantity) > 0 AND CAST(sum(unit_price) AS DOUBLE) / CAST(count(*) AS DOUBLE) > 0
),
elasticity AS (
    SELECT stock_code, CAST(count(*) AS BIGINT) AS weeks, stddev_samp(price) AS price_std,
           CASE WHEN count(*) >= 6 AND stddev_samp(price) > 0.01
                THEN round_even(regr_slope(ln(CAST(greatest(units, 1) AS DOUBLE)), ln(price)) * 100, 0) / 100
           END AS elasticity
    FROM weekly GROUP BY stock_code
),
price_sums AS (
    SELECT stock_code, CAST(count(*) AS BIGINT) AS lines,
           CAST(sum(CAST(unit_price * 10000 AS HUGEINT)) AS HUGEINT) AS s4
    FROM cleaned WHERE stock_code IS NOT NULL GROUP BY stock_code
),
cur_price AS (
    -- exact half-even rounding of the rational mean s4 / (10000 n) to hundredths
    SELECT stock_code, lines,
           CAST(CAST(s4 // (100 * lines)
                     + CASE WHEN 2 * (s4 % (100 * lines)) > 100 * lines THEN 1
                            WHEN 2 * (s4 % (100 * lines)) < 100 * lines THEN 0
                            ELSE (s4 // (100 * lines)) % 2 END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
               AS current_price
    FROM price_sums
),
advice AS (
    SELECT p.stock_code, CAST(coalesce(e.weeks, 0) AS BIGINT) AS weeks, p.current_price, e.elasticity,
           CASE WHEN e.elasticity IS NULL THEN 0.0 WHEN e.elasticity < -1 THEN -3.0
                WHEN e.elasticity < -0.2 THEN 2.0 ELSE 0.0 END AS change_pct,
           CASE WHEN e.elasticity IS NULL THEN 'insufficient_data' WHEN e.elasticity < -1 THEN 'decrease'
                WHEN e.elasticity < -0.2 THEN 'increase' ELSE 'hold' END AS action
    FROM cur_price p LEFT JOIN elasticity e USING (stock_code)
),
advice2 AS (
    SELECT *, CAST(round_even(current_price * (100 + CAST(change_pct AS DECIMAL(10,4))) / 100, 2) AS DECIMAL(18,2))
               AS recommended_price
    FROM advice
),
plan AS (
    SELECT t.product_rank, t.stock_code, t.description, a.current_price, a.elasticity, a.change_pct,
           a.recommended_price, a.action
    FROM top5 t LEFT JOIN advice2 a USING (stock_code)
),
"""

_RFM = """
snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS s FROM cleaned),
rfm AS (
    SELECT customer_id,
           CAST((epoch_us(any_value(snap.s)) - epoch_us(max(invoice_ts))) // 86400000000 AS BIGINT) AS recency,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
           CAST(sum(revenue) AS DECIMAL(38,4)) AS monetary
    FROM cleaned, snap GROUP BY customer_id
),
"""

_PERSONAS = """
seg_summary AS (
    SELECT segment, CAST(count(*) AS BIGINT) AS customers, avg(CAST(recency AS DOUBLE)) AS mr,
           avg(CAST(frequency AS DOUBLE)) AS mf, CAST(avg(monetary) AS DOUBLE) AS mm
    FROM segmented GROUP BY segment
),
seg_ranked AS (
    SELECT *, row_number() OVER (ORDER BY mm DESC, segment) = 1 AS is_vip,
           row_number() OVER (ORDER BY mf DESC, segment) = 1 AS is_loyal,
           row_number() OVER (ORDER BY mr DESC, segment) = 1 AS is_risk
    FROM seg_summary
),
personas AS (
    SELECT CAST(segment AS INT) AS segment, customers, round_even(mr * 10, 0) / 10 AS avg_recency_days,
           round_even(mf * 10, 0) / 10 AS avg_frequency, round_even(mm * 10, 0) / 10 AS avg_monetary,
           CASE WHEN is_risk THEN 'at_risk' WHEN is_vip THEN 'vip' WHEN is_loyal THEN 'loyal' ELSE 'occasional' END
               AS persona
    FROM seg_ranked
)
"""

_SCORES = r"""
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM product_reviews ORDER BY review_id
),
prep AS (
    SELECT review_id, stock_code, review_text,
           regexp_extract_all(coalesce(review_text, ''), '[\p{L}\p{Nd}'']+') AS toks,
           coalesce(length(review_text) - length(replace(review_text, '!', '')), 0) AS n_excl,
           coalesce(regexp_matches(review_text, '\p{Ll}'), false) AS has_lower
    FROM reviews
),
prep2 AS (
    SELECT *, coalesce(list_position(list_transform(toks, lambda x: lower(x)), 'but'), 0) AS but_pos FROM prep
),
tok AS (
    SELECT review_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos FROM prep2
),
lex AS (SELECT lower(token) AS k, kind, CAST(valence AS DOUBLE) AS valence FROM sentiment_words),
m AS (SELECT t.review_id, t.pos, t.token, l.kind, l.valence FROM tok t JOIN lex l ON lower(t.token) = l.k),
words AS (
    SELECT w.review_id, w.pos, w.token, w.valence AS v,
           coalesce((SELECT sum(b.valence) FROM m b WHERE b.review_id = w.review_id AND b.kind = 'booster'
                     AND b.pos BETWEEN w.pos - 3 AND w.pos - 1), 0) AS bsum,
           EXISTS (SELECT 1 FROM m n WHERE n.review_id = w.review_id AND n.kind = 'negation'
                   AND n.pos BETWEEN w.pos - 3 AND w.pos - 1) AS neg
    FROM m w WHERE w.kind = 'word'
),
contrib AS (
    SELECT w.review_id,
           (CASE WHEN neg THEN -0.74 ELSE 1.0 END)
           * (v + sign(v) * bsum
              + CASE WHEN length(regexp_replace(w.token, '[^\p{L}]', '', 'g')) >= 2
                          AND NOT regexp_matches(w.token, '\p{Ll}') AND p.has_lower
                     THEN sign(v) * 0.733 ELSE 0 END)
           * CASE WHEN p.but_pos = 0 THEN 1.0 WHEN w.pos < p.but_pos THEN 0.5
                  WHEN w.pos > p.but_pos THEN 1.5 ELSE 1.0 END AS c
    FROM words w JOIN prep2 p USING (review_id)
),
sums AS (
    SELECT p.review_id, p.stock_code, p.n_excl, coalesce(sum(c.c), 0) AS s
    FROM prep2 p LEFT JOIN contrib c USING (review_id) GROUP BY p.review_id, p.stock_code, p.n_excl
),
lifted AS (
    SELECT *, CASE WHEN s <> 0 THEN s + sign(s) * 0.292 * least(n_excl, 4) ELSE 0 END AS ls FROM sums
),
scored AS (
    SELECT review_id, stock_code, round_even(ls / sqrt(ls * ls + 15) * 1000, 0) / 1000 AS compound,
           CASE WHEN ls / sqrt(ls * ls + 15) > 0.2 THEN 'Positive'
                WHEN ls / sqrt(ls * ls + 15) < -0.2 THEN 'Negative' ELSE 'Neutral' END AS sentiment
    FROM lifted
)
"""

CLEAN_TRANSACTIONS_SQL = CLEANED_LINES_CTE + "x AS (SELECT 1) SELECT * FROM cleaned"

CLEANING_PROFILE_SQL = CLEANED_LINES_CTE + """
n_in AS (SELECT count(*) AS rows_in FROM invoice_lines)
SELECT n_in.rows_in, count(*) FILTER (WHERE is_bulk_anomaly) AS anomalies_capped, count(*) AS rows_after_cleaning,
       n_in.rows_in - count(*) AS rows_removed,
       round_even(CAST(n_in.rows_in - count(*) AS DOUBLE) * 100 / CAST(n_in.rows_in AS DOUBLE) * 100, 0) / 100
           AS pct_removed,
       CAST(min(invoice_ts) AS DATE) AS first_date, CAST(max(invoice_ts) AS DATE) AS last_date,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT stock_code) AS n_products,
       count(DISTINCT country) AS n_countries, count(DISTINCT invoice_no) AS n_invoices,
       CAST(round_even(sum(revenue), 2) AS DECIMAL(38,2)) AS total_revenue
FROM cleaned, n_in GROUP BY n_in.rows_in
"""

LENIENT_CLEANING_PROFILE_SQL = CLEANED_LINES_CTE.replace(
    "strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts",
    "try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts",
).replace(
    "FROM kept\n),\nlines AS (SELECT DISTINCT * FROM converted)",
    "FROM kept\n),\nlines AS (SELECT DISTINCT * FROM converted WHERE invoice_ts IS NOT NULL)",
) + """
n_in AS (SELECT count(*) AS rows_in FROM invoice_lines),
bad AS (SELECT count(*) AS unreadable_dates FROM kept
        WHERE NOT coalesce(regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                           AND try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NOT NULL, false))
SELECT n_in.rows_in, count(*) FILTER (WHERE is_bulk_anomaly) AS anomalies_capped, count(*) AS rows_after_cleaning,
       n_in.rows_in - count(*) AS rows_removed,
       round_even(CAST(n_in.rows_in - count(*) AS DOUBLE) * 100 / CAST(n_in.rows_in AS DOUBLE) * 100, 0) / 100
           AS pct_removed,
       CAST(min(invoice_ts) AS DATE) AS first_date, CAST(max(invoice_ts) AS DATE) AS last_date,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT stock_code) AS n_products,
       count(DISTINCT country) AS n_countries, count(DISTINCT invoice_no) AS n_invoices,
       CAST(round_even(sum(revenue), 2) AS DECIMAL(38,2)) AS total_revenue, any_value(bad.unreadable_dates) AS unreadable_dates
FROM cleaned, n_in, bad GROUP BY n_in.rows_in
"""

RAW_LINE_ISSUE_COUNTS_SQL = CLEANED_LINES_CTE + """
x AS (SELECT 1)
SELECT 'missing_customer' AS issue, (SELECT count(*) FROM raw_issue WHERE issue = 'missing_customer') AS rows
UNION ALL SELECT 'cancellation', (SELECT count(*) FROM raw_issue WHERE issue = 'cancellation')
UNION ALL SELECT 'non_positive', (SELECT count(*) FROM raw_issue WHERE issue = 'non_positive')
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM kept) - (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'kept', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'bulk_anomaly', (SELECT count(*) FROM cleaned WHERE is_bulk_anomaly)
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       {_ROW_ISSUE} AS reason
FROM invoice_lines WHERE {_ROW_ISSUE} IS NOT NULL
"""

QUANTITY_CAPS_SQL = CLEANED_LINES_CTE + """
x AS (SELECT 1)
SELECT c.stock_code, c.n_lines, c.cap, c.max_quantity,
       CAST((SELECT count(*) FROM lines l WHERE l.stock_code = c.stock_code AND l.quantity > c.cap) AS BIGINT)
           AS anomalies
FROM caps c
"""

BULK_ORDER_ANOMALIES_SQL = CLEANED_LINES_CTE + """
x AS (SELECT 1)
SELECT invoice_no, stock_code, description, invoice_ts, unit_price, customer_id, country,
       quantity AS original_quantity, capped_quantity, cap
FROM capped WHERE is_bulk_anomaly
"""

INVOICE_DATE_CHECK_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       ({_ROW_ISSUE}) IS NULL AS would_be_kept
FROM invoice_lines
WHERE NOT coalesce(regexp_full_match(invoice_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                   AND try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NOT NULL, false)
"""

TOP_PRODUCTS_SQL = CLEANED_LINES_CTE + "x AS (SELECT 1) SELECT CAST(product_rank AS INT) AS product_rank, stock_code, description, total_units FROM top5"

TOP_COUNTRIES_SQL = CLEANED_LINES_CTE + """
x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INT) AS country_rank, country, revenue
FROM (SELECT country, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue FROM cleaned
      WHERE country IS NOT NULL GROUP BY country)
ORDER BY revenue DESC, country LIMIT 10
"""

LINES_FOR_PRODUCTS_SQL = CLEANED_LINES_CTE + """
x AS (SELECT 1)
SELECT * FROM cleaned WHERE stock_code IN (SELECT stock_code FROM top5)
"""

DAILY_TOTAL_DEMAND_SQL = CLEANED_LINES_CTE + """
d AS (SELECT CAST(invoice_ts AS DATE) AS ds, sum(quantity) AS units FROM cleaned GROUP BY 1),
span AS (SELECT min(ds) AS f, max(ds) AS l FROM d)
SELECT CAST(g.x AS DATE) AS ds, CAST(coalesce(d.units, 0) AS BIGINT) AS units
FROM span, LATERAL (SELECT unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS x) g
LEFT JOIN d ON d.ds = CAST(g.x AS DATE)
WHERE span.f IS NOT NULL
"""

MONTHLY_SALES_SQL = CLEANED_LINES_CTE + """
x AS (SELECT 1)
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM cleaned GROUP BY 1
"""

BASKET_PAIRS_SQL = CLEANED_LINES_CTE + """
tops AS (
    SELECT DISTINCT stock_code FROM (
        SELECT stock_code, description, sum(quantity) AS units FROM cleaned WHERE stock_code IS NOT NULL GROUP BY ALL
        ORDER BY units DESC, stock_code, description LIMIT 5)
),
items AS (SELECT DISTINCT invoice_no, stock_code FROM cleaned),
sold AS (SELECT stock_code, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
    SELECT a.stock_code, b.stock_code AS paired_code, count(*) AS both_n
    FROM items a JOIN tops USING (stock_code) JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY ALL
),
everything AS (SELECT count(DISTINCT invoice_no) AS n FROM cleaned)
SELECT p.stock_code,
       CAST(row_number() OVER (PARTITION BY p.stock_code ORDER BY both_n DESC, paired_code) AS INT) AS pair_rank,
       paired_code, both_n AS invoices_both, both_n / e.n AS support,
       CAST(both_n AS DOUBLE) * e.n / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM pairs p JOIN sold s ON s.stock_code = p.stock_code JOIN sold t ON t.stock_code = p.paired_code, everything e
"""

DAILY_SKU_DEMAND_SQL = CLEANED_LINES_CTE + "x AS (SELECT 1) SELECT * FROM sku_series"

FORECAST_FEATURES_SQL = _TOP_FEATURES + "x AS (SELECT 1) SELECT * FROM ff"

FORECAST_ELIGIBILITY_SQL = CLEANED_LINES_CTE + _TOP_SERIES + """
spans AS (SELECT stock_code, CAST(count(*) AS INT) AS span_days FROM top_series GROUP BY stock_code),
e AS (SELECT stock_code, span_days, CAST(greatest(span_days - 14, 0) AS INT) AS feature_rows FROM spans)
SELECT stock_code, span_days, feature_rows, feature_rows >= 30 AS eligible,
       CAST(CASE WHEN feature_rows >= 30 THEN floor(CAST(0.85 AS DOUBLE) * feature_rows) ELSE 0 END AS INT) AS train_rows,
       CAST(CASE WHEN feature_rows >= 30 THEN feature_rows - floor(CAST(0.85 AS DOUBLE) * feature_rows) ELSE 0 END AS INT)
           AS holdout_rows
FROM e
"""

BASELINE_HOLDOUT_ERROR_SQL = _TOP_FEATURES + "x AS (SELECT 1) SELECT * FROM baseline"

DEMAND_STATS_SQL = _TOP_FEATURES + "x AS (SELECT 1) SELECT * FROM stats"

RECENT_HISTORY_SQL = _TOP_FEATURES + """
x AS (SELECT 1)
SELECT stock_code, ds, units FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY ds DESC) AS r FROM elig_series) WHERE r <= 60
"""

ROLLING_MEAN_FORECAST_SQL = _TOP_FEATURES + "x AS (SELECT 1) SELECT * FROM rec"

FORECAST_SUMMARY_ROLLING_MEAN_SQL = _TOP_FEATURES + _BEST_RANKED + "x AS (SELECT 1) SELECT * FROM summary_rm"

INVENTORY_PLAN_ROLLING_MEAN_SQL = _TOP_FEATURES + _BEST_RANKED + _inventory("summary_rm") + "SELECT * FROM inv"

STOCK_AT_RISK_SQL = _TOP_FEATURES + _BEST_RANKED + _inventory("summary_rm") + (
    "SELECT * FROM inv WHERE status IN ('understock', 'overstock')"
)

STOCK_RISK_COUNTS_SQL = _TOP_FEATURES + _BEST_RANKED + _inventory("summary_rm") + """
SELECT CAST(count(*) AS BIGINT) AS skus_analysed,
       CAST(count(*) FILTER (WHERE status = 'understock') AS BIGINT) AS understocked,
       CAST(count(*) FILTER (WHERE status = 'overstock') AS BIGINT) AS overstocked
FROM inv
"""

CURRENT_STOCK_ON_HAND_SQL = "WITH " + _LATEST_STOCK + "x AS (SELECT 1) SELECT * FROM latest_stock"

INVENTORY_WITH_STOCK_COUNTS_SQL = _TOP_FEATURES + _BEST_RANKED + _LATEST_STOCK + _inventory(
    "summary_rm", stock="latest_stock"
) + "SELECT * FROM inv"

CATALOGUE_INVENTORY_PLAN_SQL = _ALL_FEATURES + _inventory("fmean", with_description=False) + "SELECT * FROM inv"

PURCHASE_ORDERS_SQL = f"""
SELECT stock_code, s.counted_at, s.on_hand, p.reorder_point, p.reorder_point - s.on_hand AS order_units
FROM ({CATALOGUE_INVENTORY_PLAN_SQL}) p JOIN ({CURRENT_STOCK_ON_HAND_SQL}) s USING (stock_code)
WHERE s.on_hand < p.reorder_point
"""

STOCK_POSITION_SQL = CLEANED_LINES_CTE + f"""
stock AS ({CURRENT_STOCK_ON_HAND_SQL}),
sold AS (
    SELECT s.stock_code, CAST(sum(l.quantity) AS BIGINT) AS units
    FROM stock s JOIN lines l ON l.stock_code = s.stock_code AND l.invoice_ts > s.counted_at GROUP BY s.stock_code
)
SELECT stock_code, counted_at, on_hand, coalesce(units, 0) AS sold_since, on_hand - coalesce(units, 0) AS expected_on_hand
FROM stock LEFT JOIN sold USING (stock_code)
"""

WEEKLY_PRICE_QUANTITY_SQL = CLEANED_LINES_CTE + _PRICING + "x AS (SELECT 1) SELECT * FROM weekly"

PRICE_ELASTICITY_SQL = CLEANED_LINES_CTE + _PRICING + "x AS (SELECT 1) SELECT * FROM elasticity"

CURRENT_PRICE_SQL = CLEANED_LINES_CTE + _PRICING + "x AS (SELECT 1) SELECT * FROM cur_price"

PRICING_PLAN_SQL = CLEANED_LINES_CTE + _PRICING + "x AS (SELECT 1) SELECT * FROM plan"

ESTIMABLE_PRICES_SQL = CLEANED_LINES_CTE + _PRICING + "x AS (SELECT 1) SELECT * FROM plan WHERE elasticity IS NOT NULL"

PRICING_OVERVIEW_SQL = CLEANED_LINES_CTE + _PRICING + """
x AS (SELECT 1)
SELECT CAST(count(*) AS BIGINT) AS skus_priced, CAST(count(elasticity) AS BIGINT) AS with_elasticity,
       min(change_pct) AS min_change_pct, max(change_pct) AS max_change_pct
FROM plan
"""

CATALOGUE_PRICING_PLAN_SQL = CLEANED_LINES_CTE + _PRICING + """
x AS (SELECT 1)
SELECT stock_code, weeks, current_price, elasticity, change_pct, recommended_price, action FROM advice2
"""

CUSTOMER_RFM_SQL = CLEANED_LINES_CTE + _RFM + "x AS (SELECT 1) SELECT * FROM rfm"

REPEAT_PURCHASE_RATE_SQL = CLEANED_LINES_CTE + """
inv AS (SELECT customer_id, invoice_no, min(invoice_ts) AS ts FROM cleaned GROUP BY ALL),
firsts AS (SELECT customer_id, min(ts) AS first_ts FROM inv GROUP BY customer_id),
per_customer AS (
    SELECT f.first_ts, (SELECT min(i.ts) FROM inv i WHERE i.customer_id = f.customer_id AND i.ts > f.first_ts) AS second_ts
    FROM firsts f
),
w AS (SELECT unnest([30, 60, 90]) AS window_days),
judged AS (
    SELECT w.window_days, p.first_ts + to_days(CAST(w.window_days AS INT)) AS until, p.second_ts,
           until <= (SELECT max(invoice_ts) FROM cleaned) AS complete
    FROM w, per_customer p
)
SELECT CAST(window_days AS INT) AS window_days, CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE complete AND second_ts <= until) AS BIGINT) AS repeat_customers,
       CASE WHEN customers > 0 THEN repeat_customers * 100.0 / customers END AS repeat_pct
FROM judged GROUP BY window_days
"""

SCALED_RFM_SQL = CLEANED_LINES_CTE + _RFM + """
logs AS (
    SELECT customer_id, ln(1 + greatest(CAST(recency AS DOUBLE), 0)) AS xr,
           ln(1 + greatest(CAST(frequency AS DOUBLE), 0)) AS xf, ln(1 + greatest(CAST(monetary AS DOUBLE), 0)) AS xm
    FROM rfm
),
st AS (SELECT avg(xr) AS ar, avg(xf) AS af, avg(xm) AS am, stddev_pop(xr) AS sr, stddev_pop(xf) AS sf,
              stddev_pop(xm) AS sm FROM logs)
SELECT customer_id, CASE WHEN sr > 0 THEN (xr - ar) / sr ELSE 0 END AS z_recency,
       CASE WHEN sf > 0 THEN (xf - af) / sf ELSE 0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (xm - am) / sm ELSE 0 END AS z_monetary
FROM logs, st
"""

CUSTOMER_SEGMENTS_RULE_BASED_SQL = CLEANED_LINES_CTE + _RFM + """
segmented AS (SELECT *, CAST(customer_id % 4 AS INT) AS segment FROM rfm),
""" + _PERSONAS + """
SELECT *, customers * 100.0 / sum(customers) OVER () AS share_pct FROM personas
"""

REVIEW_SENTIMENT_SQL = _SCORES + "SELECT * FROM scored"

SENTIMENT_DISTRIBUTION_SQL = _SCORES + """
SELECT sentiment, CAST(count(*) AS BIGINT) AS reviews FROM scored GROUP BY sentiment
"""

POSITIVE_SHARE_SQL = _SCORES + """
SELECT CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (WHERE sentiment = 'Positive') AS BIGINT) AS positive,
       CASE WHEN count(*) > 0
            THEN round_even(count(*) FILTER (WHERE sentiment = 'Positive') * 100.0 / count(*), 0) END
           AS positive_pct
FROM scored
"""

PRODUCT_SENTIMENT_SUMMARY_SQL = _SCORES + """
SELECT s.stock_code, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE sentiment = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 'Neutral') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE sentiment = 'Negative') AS BIGINT) AS negative,
       sum(round_even(compound * 1000, 0)) / (count(*) * 1000.0) AS mean_compound,
       avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM scored s JOIN reviews r USING (review_id)
WHERE s.stock_code IS NOT NULL GROUP BY s.stock_code
"""

COMPLAINT_TERMS_SQL = _SCORES + r"""
, texts AS (SELECT DISTINCT ON (review_id) review_id, review_text FROM product_reviews),
terms AS (
    SELECT DISTINCT review_id, sentiment, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{Nd}'']+')) AS term
    FROM scored JOIN texts USING (review_id)
)
SELECT term, count(*) AS reviews, count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
       (count(*) FILTER (WHERE sentiment = 'Negative') / count(*))
           / (SELECT count(*) FILTER (WHERE sentiment = 'Negative') / count(*) FROM scored) AS lift
FROM terms
WHERE regexp_matches(term, '\p{L}') AND term NOT IN (SELECT lower(token) FROM sentiment_words)
GROUP BY term HAVING count(*) FILTER (WHERE sentiment = 'Negative') > 0
"""

REVIEW_FEED_UPSERT_SQL = """
SELECT DISTINCT ON (review_id) review_id, stock_code, customer_id, review_ts, rating, review_text
FROM product_reviews ORDER BY review_id
"""

REVIEW_PRODUCT_ASSIGNMENT_SQL = CLEANED_LINES_CTE + """
reviews AS (SELECT DISTINCT ON (review_id) review_id, stock_code FROM product_reviews ORDER BY review_id),
unlinked AS (
    SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS i FROM reviews WHERE stock_code IS NULL
),
m AS (SELECT count(*) AS m FROM top5)
SELECT review_id, stock_code AS product_code, CAST(NULL AS VARCHAR) AS description, 'feed' AS assigned_by
FROM reviews WHERE stock_code IS NOT NULL
UNION ALL
SELECT u.review_id, t.stock_code, t.description, 'round_robin'
FROM unlinked u, m LEFT JOIN top5 t ON m.m > 0 AND t.product_rank = (u.i % m.m) + 1
"""
