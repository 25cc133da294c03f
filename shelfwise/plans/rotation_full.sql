-- Per-variant rotation for 2026-02-22..2026-03-08: stock (latest month not after the day's month,
-- no year floor) full-joined with net sales, with flags.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-22', DATE '2026-03-09', INTERVAL 1 DAY) t(d)),
s AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, trim(variant, ' ') AS variant,
           CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
           sum(on_hand) AS on_hand,
           sum(on_hand * CASE WHEN unit_cost <> 0 THEN unit_cost ELSE last_cost END) AS value,
           max(CASE WHEN regexp_matches(trim(last_sale, ' '), '^[12][0-9]{7}$') THEN CAST(try_strptime(trim(last_sale, ' '), '%Y%m%d') AS DATE) END) AS last_sale
    FROM stock_snapshots WHERE trim(warehouse, ' ') LIKE '%01' GROUP BY 1, 2, 3, 4, 5, 6
),
pick AS (
    SELECT company, store, warehouse, item, variant, day, max(month) AS month
    FROM s JOIN days ON s.month <= date_trunc('month', day) GROUP BY 1, 2, 3, 4, 5, 6
),
stock AS (
    SELECT p.company, p.store, p.warehouse, p.item, p.variant, p.day, s.on_hand, s.value, s.last_sale
    FROM pick p JOIN s USING (company, store, warehouse, item, variant, month)
    WHERE s.on_hand > 0 OR s.value > 0
),
sales AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, trim(variant, ' ') AS variant, CAST(strptime(day, '%Y%m%d') AS DATE) AS day,
           sum(qty) AS qty, sum(net) AS revenue
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260222' AND '20260308' AND trim(warehouse, ' ') LIKE '%01'
      AND (accum_doc IS NULL OR accum_doc NOT LIKE 'Z%')
    GROUP BY 1, 2, 3, 4, 5, 6
),
j AS (
    SELECT coalesce(a.company, b.company) AS company, coalesce(a.day, b.day) AS day,
           coalesce(a.store, b.store) AS store, coalesce(a.warehouse, b.warehouse) AS warehouse,
           coalesce(a.item, b.item) AS item, coalesce(a.variant, b.variant) AS variant,
           coalesce(b.qty, 0) AS qty_sold, coalesce(b.revenue, 0) AS revenue,
           coalesce(a.on_hand, 0) AS on_hand, coalesce(a.value, 0) AS stock_value, a.last_sale
    FROM stock a FULL JOIN sales b USING (company, store, warehouse, item, variant, day)
)
SELECT company, day, store, warehouse, item, variant,
       CAST(qty_sold AS DECIMAL(18,4)) AS qty_sold, CAST(revenue AS DECIMAL(18,4)) AS revenue,
       CAST(on_hand AS DECIMAL(18,4)) AS on_hand, CAST(stock_value AS DECIMAL(18,4)) AS stock_value,
       qty_sold > 0 AND on_hand <= 0 AS stock_out, qty_sold = 0 AND on_hand > 0 AS idle,
       CAST(CASE WHEN qty_sold > 0 THEN 0 WHEN last_sale IS NULL OR last_sale > day THEN NULL
                 ELSE day - last_sale END AS INTEGER) AS days_without_sale
FROM j
