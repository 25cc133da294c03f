-- Daily February 2026 stock per key: January's on-hand plus signed movements up to each day
-- (a correlated sum instead of a running window).
WITH opening AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, sum(on_hand) AS opening
    FROM stock_snapshots WHERE trim(month, ' ') = '202601' GROUP BY 1, 2, 3, 4
),
mv AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(day, '%Y%m%d') AS DATE) AS day,
           CASE direction WHEN 1 THEN qty WHEN 2 THEN -qty ELSE 0 END AS q
    FROM (SELECT DISTINCT * FROM stock_moves)
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260201' AND '20260228'
),
keys AS (SELECT company, store, warehouse, item FROM opening UNION SELECT company, store, warehouse, item FROM mv),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-01', DATE '2026-03-01', INTERVAL 1 DAY) t(d))
SELECT k.company, k.store, k.warehouse, k.item, d.day,
       CAST(coalesce((SELECT sum(q) FROM mv WHERE mv.company = k.company AND mv.store = k.store
                        AND mv.warehouse = k.warehouse AND mv.item = k.item AND mv.day = d.day), 0) AS DECIMAL(18,4)) AS moved,
       CAST(coalesce(o.opening, 0) + coalesce((SELECT sum(q) FROM mv WHERE mv.company = k.company AND mv.store = k.store
                        AND mv.warehouse = k.warehouse AND mv.item = k.item AND mv.day <= d.day), 0) AS DECIMAL(18,4)) AS stock
FROM keys k CROSS JOIN days d
LEFT JOIN opening o ON o.company = k.company AND o.store = k.store AND o.warehouse = k.warehouse AND o.item = k.item
