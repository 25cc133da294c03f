-- Running latest sale day per company, store and item for 2026-01-10..2026-01-31, year scope
-- (a correlated max instead of a running window).
WITH sold AS (
    SELECT DISTINCT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(item, ' ') AS item,
           CAST(strptime(day, '%Y%m%d') AS DATE) AS day
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260101' AND '20260131' AND trim(warehouse, ' ') LIKE '%01' AND (accum_doc IS NULL OR trim(accum_doc, ' ') NOT LIKE 'Z%')
),
keys AS (SELECT DISTINCT company, store, item FROM sold),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-10', DATE '2026-02-01', INTERVAL 1 DAY) t(d)),
g AS (
    SELECT k.company, k.store, k.item, d.day,
           (SELECT max(s.day) FROM sold s WHERE s.company = k.company AND s.store = k.store AND s.item = k.item
              AND s.day <= d.day AND s.day >= date_trunc('year', d.day)) AS last_sale
    FROM keys k CROSS JOIN days d
)
SELECT company, store, item, day, last_sale, coalesce(last_sale = day, false) AS sold FROM g
