-- Sales fact for 2026-02-22..2026-03-08: counted POS lines summed per store, branch, till, day,
-- document, seller, category and level-1 line.
WITH items AS (
    SELECT trim(item, ' ') AS item, trim(variant, ' ') AS variant,
           min(trim(category, ' ')) AS category, min(trim(line1, ' ')) AS line1
    FROM item_master GROUP BY 1, 2
),
lines AS (
    SELECT trim(p.company, ' ') AS company, trim(p.store, ' ') AS store, trim(p.branch, ' ') AS branch,
           trim(p.till, ' ') AS till, CAST(strptime(p.day, '%Y%m%d') AS DATE) AS day,
           trim(p.doc_type, ' ') AS doc_type, trim(p.doc_no, ' ') AS doc_no, trim(p.seller, ' ') AS seller,
           i.category, i.line1, p.net, p.tax, p.gross,
           CASE WHEN regexp_matches(lpad(trim(p.time, ' '), 4, '0'), '^([01][0-9]|2[0-3])[0-5][0-9]$')
                THEN substr(lpad(trim(p.time, ' '), 4, '0'), 1, 2) || ':' || substr(lpad(trim(p.time, ' '), 4, '0'), 3, 2) || ':00'
           END AS t
    FROM pos_lines p
    JOIN items i ON i.item = trim(p.item, ' ') AND i.variant = trim(p.variant, ' ')
    WHERE regexp_matches(p.day, '^[12][0-9]{7}$') AND try_strptime(p.day, '%Y%m%d') IS NOT NULL
      AND p.day BETWEEN '20260222' AND '20260308'
      AND p.doc_type IS NOT NULL AND trim(p.doc_type, ' ') NOT LIKE 'Z%'
),
names AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store,
           min(regexp_replace(store_name, '^\s+|\s+$', '', 'g')) AS store_name
    FROM store_master GROUP BY 1, 2
)
SELECT l.company, l.store, l.branch, l.till, l.day, l.doc_type, l.doc_no, l.seller, l.category, l.line1,
       CAST(sum(net) AS DECIMAL(18,4)) AS net, CAST(sum(tax) AS DECIMAL(18,4)) AS tax,
       CAST(coalesce(sum(CASE WHEN tax IS NOT NULL THEN net + tax END), 0) AS DECIMAL(18,4)) AS net_plus_tax,
       CAST(sum(gross) AS DECIMAL(18,4)) AS gross, max(t) AS last_time, n.store_name
FROM lines l LEFT JOIN names n ON n.company = l.company AND n.store = l.store
GROUP BY l.company, l.store, l.branch, l.till, l.day, l.doc_type, l.doc_no, l.seller, l.category, l.line1, n.store_name
