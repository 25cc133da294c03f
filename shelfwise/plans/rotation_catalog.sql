-- Catalog rotation for 2026-02-22..2026-03-08: variants collapsed, category '4', retail stores,
-- rows with stock, sales or a unit cost.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-22', DATE '2026-03-09', INTERVAL 1 DAY) t(d)),
items AS (
    SELECT trim(item, ' ') AS item, min(trim(category, ' ')) AS category, min(trim(line2, ' ')) AS line2,
           min(avg_cost) AS avg_cost, min(last_cost) AS last_cost
    FROM item_master GROUP BY 1
),
nonretail AS (SELECT trim(company, ' ') AS company, trim(store, ' ') AS store FROM store_master
              GROUP BY 1, 2 HAVING NOT bool_or(is_retail)),
snap AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
           sum(available) AS available, max(unit_cost) AS unit_cost
    FROM stock_snapshots
    WHERE trim(warehouse, ' ') LIKE '%01' AND trim(store, ' ') <> '' AND trim(item, ' ') <> ''
    GROUP BY 1, 2, 3, 4, 5
),
pick AS (
    SELECT company, store, warehouse, item, day, max(month) AS month FROM snap JOIN days
      ON month <= date_trunc('month', day) AND month >= date_trunc('year', day) GROUP BY 1, 2, 3, 4, 5
),
sales AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(day, '%Y%m%d') AS DATE) AS day,
           sum(qty) AS qty, sum(gross) AS revenue, coalesce(sum(cost), 0) AS cost
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260222' AND '20260308' AND trim(warehouse, ' ') LIKE '%01'
      AND (accum_doc IS NULL OR accum_doc NOT LIKE 'Z%')
    GROUP BY 1, 2, 3, 4, 5
),
j AS (
    SELECT p.company, p.day, p.store, p.warehouse, p.item, i.line2,
           coalesce(b.qty, 0) AS qty_sold, coalesce(b.revenue, 0) AS revenue, coalesce(b.cost, 0) AS cost0,
           s.available, s.unit_cost,
           coalesce(nullif(s.unit_cost, 0), nullif(i.avg_cost, 0), nullif(i.last_cost, 0), 0) AS fallback
    FROM pick p
    JOIN snap s USING (company, store, warehouse, item, month)
    JOIN items i ON i.item = p.item AND i.category = '4'
    LEFT JOIN sales b ON b.company = p.company AND b.store = p.store AND b.warehouse = p.warehouse
                     AND b.item = p.item AND b.day = p.day
    WHERE NOT EXISTS (SELECT 1 FROM nonretail n WHERE n.company = p.company AND n.store = p.store)
)
SELECT company, day, store, warehouse, item, line2, CAST(qty_sold AS DECIMAL(18,4)) AS qty_sold,
       CAST(revenue AS DECIMAL(18,4)) AS revenue,
       CAST(CASE WHEN cost0 = 0 AND qty_sold > 0 THEN qty_sold * fallback ELSE cost0 END AS DECIMAL(18,4)) AS cost,
       CAST(available AS DECIMAL(18,4)) AS stock_available, CAST(unit_cost AS DECIMAL(18,4)) AS unit_cost
FROM j
WHERE qty_sold <> 0 OR revenue <> 0 OR available <> 0 OR coalesce(unit_cost, 0) <> 0
