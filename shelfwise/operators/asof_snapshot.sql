-- Stock per key and day for 2025-12-20..2026-01-10 from the latest snapshot month not after the
-- day's month and not before January of the day's year (max-and-join-back).
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-20', DATE '2026-01-10' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
m AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
           CAST(sum(available) AS DECIMAL(18,4)) AS available
    FROM stock_snapshots GROUP BY 1, 2, 3, 4, 5
),
pick AS (
    SELECT company, store, warehouse, item, day, max(month) AS stock_month
    FROM m JOIN days ON m.month <= date_trunc('month', day) AND m.month >= date_trunc('year', day)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT p.company, p.store, p.warehouse, p.item, p.day, p.stock_month, m.available
FROM pick p JOIN m ON m.company = p.company AND m.store = p.store AND m.warehouse = p.warehouse
                  AND m.item = p.item AND m.month = p.stock_month
