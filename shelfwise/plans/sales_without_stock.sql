-- Sales in 2026-02-22..2026-03-08 (category '4', main warehouses) on key-days with no stock row.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-22', DATE '2026-03-09', INTERVAL 1 DAY) t(d)),
scope AS (SELECT trim(item, ' ') AS item FROM item_master GROUP BY 1 HAVING bool_or(trim(category, ' ') = '4')),
snap AS (
    SELECT DISTINCT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month
    FROM stock_snapshots WHERE trim(warehouse, ' ') LIKE '%01'
),
grid AS (
    SELECT DISTINCT s.company, s.store, s.warehouse, s.item, d.day FROM snap s JOIN days d
      ON s.month <= date_trunc('month', d.day) AND s.month >= date_trunc('year', d.day)
),
sales AS (
    SELECT trim(company, ' ') AS company, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, trim(store, ' ') AS store,
           trim(warehouse, ' ') AS warehouse, trim(item, ' ') AS item, sum(qty) AS qty, sum(gross) AS revenue
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260222' AND '20260308' AND trim(warehouse, ' ') LIKE '%01'
      AND (accum_doc IS NULL OR accum_doc NOT LIKE 'Z%')
    GROUP BY 1, 2, 3, 4, 5
)
SELECT company, day, store, warehouse, item, CAST(qty AS DECIMAL(18,4)) AS qty_sold,
       CAST(revenue AS DECIMAL(18,4)) AS revenue
FROM sales
WHERE item IN (SELECT item FROM scope)
  AND NOT EXISTS (SELECT 1 FROM grid g WHERE g.company = sales.company AND g.store = sales.store
                  AND g.warehouse = sales.warehouse AND g.item = sales.item AND g.day = sales.day)
