-- Per company, store and item for February 2026: net sales full-joined with February's first-month stock.
WITH sales AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(item, ' ') AS item,
           sum(qty) AS units, sum(net) AS revenue, sum(coalesce(cost, 0)) AS cost
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260201' AND '20260228' AND trim(warehouse, ' ') LIKE '%01'
      AND (accum_doc IS NULL OR accum_doc NOT LIKE 'Z%')
    GROUP BY 1, 2, 3
),
stock AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(item, ' ') AS item,
           sum(on_hand) AS on_hand, max(unit_cost) AS unit_cost,
           max(CASE WHEN regexp_matches(trim(last_sale, ' '), '^[12][0-9]{7}$') THEN CAST(try_strptime(trim(last_sale, ' '), '%Y%m%d') AS DATE) END) AS ls,
           max(CASE WHEN regexp_matches(trim(last_receipt, ' '), '^[12][0-9]{7}$') THEN CAST(try_strptime(trim(last_receipt, ' '), '%Y%m%d') AS DATE) END) AS lr
    FROM stock_snapshots WHERE trim(month, ' ') = '202602' AND trim(warehouse, ' ') LIKE '%01'
    GROUP BY 1, 2, 3
),
j AS (
    SELECT coalesce(a.company, b.company) AS company, coalesce(a.store, b.store) AS store,
           coalesce(a.item, b.item) AS item, coalesce(a.units, 0) AS units, coalesce(a.revenue, 0) AS revenue,
           coalesce(a.cost, 0) AS cost, coalesce(b.on_hand, 0) AS on_hand, b.unit_cost, b.ls, b.lr
    FROM sales a FULL JOIN stock b ON a.company = b.company AND a.store = b.store AND a.item = b.item
)
SELECT company, store, item, CAST(units AS DECIMAL(18,4)) AS units, CAST(revenue AS DECIMAL(18,4)) AS revenue,
       CAST(cost AS DECIMAL(18,4)) AS cost, CAST(on_hand AS DECIMAL(18,4)) AS on_hand,
       CASE WHEN unit_cost > 0 THEN CAST(unit_cost AS DOUBLE)
            WHEN units > 0 THEN CAST(cost AS DOUBLE) / CAST(units AS DOUBLE) ELSE 0 END AS avg_cost,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
       CAST(DATE '2026-02-28' - ls AS INTEGER) AS days_since_sale, CAST(DATE '2026-02-28' - lr AS INTEGER) AS days_since_receipt
FROM j
