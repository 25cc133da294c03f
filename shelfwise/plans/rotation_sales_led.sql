-- Key-days per variant that sold in 2026-02-22..2026-03-08 (no internal-document filter), with stock
-- of exactly the day's month.
WITH sales AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, trim(variant, ' ') AS variant, CAST(strptime(day, '%Y%m%d') AS DATE) AS day,
           sum(qty) AS qty, sum(net) AS revenue
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260222' AND '20260308' AND trim(warehouse, ' ') LIKE '%01'
    GROUP BY 1, 2, 3, 4, 5, 6
),
s AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, trim(variant, ' ') AS variant,
           CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
           sum(on_hand) AS on_hand, sum(on_hand * CASE WHEN unit_cost <> 0 THEN unit_cost ELSE last_cost END) AS value
    FROM stock_snapshots WHERE trim(warehouse, ' ') LIKE '%01' GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT a.company, a.day, a.store, a.warehouse, a.item, a.variant,
       CAST(a.qty AS DECIMAL(18,4)) AS qty_sold, CAST(a.revenue AS DECIMAL(18,4)) AS revenue,
       CAST(coalesce(s.on_hand, 0) AS DECIMAL(18,4)) AS on_hand, CAST(coalesce(s.value, 0) AS DECIMAL(18,4)) AS stock_value
FROM sales a LEFT JOIN s ON s.company = a.company AND s.store = a.store AND s.warehouse = a.warehouse
                         AND s.item = a.item AND s.variant = a.variant AND s.month = date_trunc('month', a.day)
