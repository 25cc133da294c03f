-- Units sold against average monthly stock per company, store and item, 2025-10-01..2026-03-31.
WITH sold AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(item, ' ') AS item, sum(qty) AS units
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL AND day BETWEEN '20251001' AND '20260331'
      AND trim(warehouse, ' ') LIKE '%01' AND (accum_doc IS NULL OR trim(accum_doc, ' ') NOT LIKE 'Z%')
    GROUP BY 1, 2, 3
),
monthly AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(item, ' ') AS item, month, sum(available) AS stock
    FROM stock_snapshots WHERE trim(month, ' ') BETWEEN '202510' AND '202603' AND trim(warehouse, ' ') LIKE '%01' GROUP BY 1, 2, 3, 4
),
stock AS (SELECT company, store, item, CAST(sum(stock) AS DOUBLE) / count(*) AS avg_stock FROM monthly GROUP BY 1, 2, 3),
own AS (SELECT trim(item, ' ') AS item, min(trim(criterion, ' ')) AS criterion, min(trim(category, ' ')) AS category FROM item_master GROUP BY 1),
named AS (
    SELECT o.item, min(nullif(regexp_replace(c.name, '^\s+|\s+$', '', 'g'), '')) AS criterion_name
    FROM own o JOIN criteria c ON trim(c.code, ' ') = o.criterion AND trim(c.category, ' ') = o.category GROUP BY 1
),
j AS (SELECT company, store, item, coalesce(units, 0) AS units, avg_stock FROM sold FULL JOIN stock USING (company, store, item))
SELECT company, store, j.item, coalesce(criterion_name, 'SIN CATEGORIA') AS criterion_name, units, avg_stock,
       CASE WHEN avg_stock > 0 THEN units / avg_stock END AS turnover,
       CASE WHEN avg_stock > 0 AND units > 0 THEN 182 / (units / avg_stock) END AS days_of_stock
FROM j LEFT JOIN named ON named.item = j.item
