-- Rotation for 2026-02-22..2026-03-08 (category '4') whose cost and last dates come from deduplicated
-- stock movements, with the last receipt date and cost (correlated lookups instead of running windows).
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-22', DATE '2026-03-09', INTERVAL 1 DAY) t(d)),
scope AS (
    SELECT trim(item, ' ') AS item, min(avg_cost) AS avg_cost, min(last_cost) AS last_cost
    FROM item_master GROUP BY 1 HAVING bool_or(trim(category, ' ') = '4')
),
snap AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
           sum(available) AS available, max(unit_cost) AS unit_cost
    FROM stock_snapshots WHERE trim(warehouse, ' ') LIKE '%01' GROUP BY 1, 2, 3, 4, 5
),
pick AS (
    SELECT company, store, warehouse, item, day, max(month) AS month FROM snap JOIN days
      ON month <= date_trunc('month', day) AND month >= date_trunc('year', day)
    WHERE item IN (SELECT item FROM scope) GROUP BY 1, 2, 3, 4, 5
),
sales AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, sum(qty) AS qty, sum(gross) AS revenue
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260222' AND '20260308' AND trim(warehouse, ' ') LIKE '%01'
      AND (accum_doc IS NULL OR accum_doc NOT LIKE 'Z%')
    GROUP BY 1, 2, 3, 4, 5
),
mv AS (
    SELECT DISTINCT move_id, trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, trim(move_type, ' ') AS t,
           unit_cost, cost
    FROM stock_moves
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL AND day <= '20260308'
),
g AS (
    SELECT p.company, p.day, p.store, p.warehouse, p.item, coalesce(b.qty, 0) AS qty_sold,
           coalesce(b.revenue, 0) AS revenue, s.available, s.unit_cost, sc.avg_cost, sc.last_cost,
           coalesce((SELECT sum(coalesce(m.cost, 0)) FROM mv m WHERE m.company = p.company AND m.store = p.store
                     AND m.warehouse = p.warehouse AND m.item = p.item AND m.day = p.day AND m.t = 'RV'), 0) AS move_cost,
           (SELECT max(m.day) FROM mv m WHERE m.company = p.company AND m.store = p.store AND m.warehouse = p.warehouse
              AND m.item = p.item AND m.t = 'RV' AND m.day <= p.day AND m.day >= date_trunc('year', p.day)) AS last_sale_move,
           (SELECT max(m.day) FROM mv m WHERE m.company = p.company AND m.store = p.store AND m.warehouse = p.warehouse
              AND m.item = p.item AND m.t = 'EA' AND m.day <= p.day AND m.day >= date_trunc('year', p.day)) AS last_receipt,
           (SELECT max(m.unit_cost) FROM mv m WHERE m.company = p.company AND m.store = p.store AND m.warehouse = p.warehouse
              AND m.item = p.item AND m.t = 'EA'
              AND m.day = (SELECT max(n.day) FROM mv n WHERE n.company = p.company AND n.store = p.store
                           AND n.warehouse = p.warehouse AND n.item = p.item AND n.t = 'EA' AND n.day <= p.day)) AS receipt_cost,
           (SELECT max(m.unit_cost) FROM mv m WHERE m.company = p.company AND m.store = p.store AND m.warehouse = p.warehouse
              AND m.item = p.item AND m.t = 'EA' AND m.unit_cost > 0
              AND m.day = (SELECT max(n.day) FROM mv n WHERE n.company = p.company AND n.store = p.store
                           AND n.warehouse = p.warehouse AND n.item = p.item AND n.t = 'EA' AND n.unit_cost > 0
                           AND n.day <= p.day)) AS pos_receipt_cost
    FROM pick p
    JOIN snap s USING (company, store, warehouse, item, month)
    JOIN scope sc ON sc.item = p.item
    LEFT JOIN sales b ON b.company = p.company AND b.store = p.store AND b.warehouse = p.warehouse
                     AND b.item = p.item AND b.day = p.day
)
SELECT company, day, store, warehouse, item, CAST(qty_sold AS DECIMAL(18,4)) AS qty_sold,
       CAST(revenue AS DECIMAL(18,4)) AS revenue,
       CAST(CASE WHEN move_cost = 0 AND qty_sold > 0
                 THEN qty_sold * coalesce(nullif(unit_cost, 0), nullif(avg_cost, 0), nullif(last_cost, 0),
                                          nullif(pos_receipt_cost, 0), 0)
                 ELSE move_cost END AS DECIMAL(18,4)) AS cost,
       CAST(available AS DECIMAL(18,4)) AS stock_available, last_sale_move, last_receipt,
       CAST(receipt_cost AS DECIMAL(18,4)) AS receipt_cost
FROM g
WHERE qty_sold <> 0 OR revenue <> 0 OR available <> 0 OR coalesce(unit_cost, 0) <> 0
