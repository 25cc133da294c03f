-- Refill plan for the sales of 2026-03-02..2026-03-31: needs and spare stock stand in line, and overlapping stretches are moved.
WITH sold AS (
    SELECT trim(company, ' ') AS company, trim(warehouse, ' ') AS warehouse, trim(item, ' ') AS item, greatest(sum(qty), 0) AS sold
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL AND day BETWEEN '20260302' AND '20260331'
      AND (accum_doc IS NULL OR trim(accum_doc, ' ') NOT LIKE 'Z%')
    GROUP BY 1, 2, 3
),
months AS (
    SELECT trim(company, ' ') AS company, trim(warehouse, ' ') AS warehouse, trim(item, ' ') AS item, month, sum(available) AS stock,
           row_number() OVER (PARTITION BY trim(company, ' '), trim(warehouse, ' '), trim(item, ' ') ORDER BY month DESC) AS nth
    FROM stock_snapshots WHERE month IN ('202601', '202602', '202603') GROUP BY 1, 2, 3, 4
),
lack AS (
    SELECT company, item, warehouse, coalesce(sold, 0) - coalesce(stock, 0) AS lack
    FROM sold FULL JOIN (SELECT * FROM months WHERE nth = 1) USING (company, warehouse, item)
),
placed AS (
    SELECT *, abs(lack) AS qty, sum(abs(lack)) OVER (PARTITION BY company, item, lack > 0 ORDER BY abs(lack) DESC, warehouse ROWS UNBOUNDED PRECEDING) AS till
    FROM lack WHERE lack <> 0
),
moved AS (
    SELECT n.company, n.item, n.warehouse AS to_warehouse, s.warehouse AS from_warehouse,
           least(n.till, s.till) - greatest(n.till - n.qty, s.till - s.qty) AS units
    FROM placed n JOIN placed s ON n.company = s.company AND n.item = s.item AND n.lack > 0 AND s.lack < 0
         AND n.till > s.till - s.qty AND s.till > n.till - n.qty
),
got AS (SELECT company, item, to_warehouse, sum(units) AS units FROM moved GROUP BY 1, 2, 3)
SELECT company, item, to_warehouse, from_warehouse, units FROM moved
UNION ALL
SELECT n.company, n.item, n.warehouse, NULL, n.qty - coalesce(g.units, 0)
FROM placed n LEFT JOIN got g ON g.company = n.company AND g.item = n.item AND g.to_warehouse = n.warehouse
WHERE n.lack > 0 AND n.qty > coalesce(g.units, 0)
