-- Documents, net and gross per company, day and store of the sales fact for 2026-02-22..2026-03-08.
WITH items AS (SELECT DISTINCT trim(item, ' ') AS item, trim(variant, ' ') AS variant FROM item_master)
SELECT trim(p.company, ' ') AS company, CAST(strptime(p.day, '%Y%m%d') AS DATE) AS day, trim(p.store, ' ') AS store,
       count(DISTINCT (trim(p.doc_type, ' '), trim(p.doc_no, ' '))) AS documents,
       CAST(sum(p.net) AS DECIMAL(18,4)) AS net, CAST(sum(p.gross) AS DECIMAL(18,4)) AS gross
FROM pos_lines p JOIN items i ON i.item = trim(p.item, ' ') AND i.variant = trim(p.variant, ' ')
WHERE regexp_matches(p.day, '^[12][0-9]{7}$') AND try_strptime(p.day, '%Y%m%d') IS NOT NULL
  AND p.day BETWEEN '20260222' AND '20260308'
  AND p.doc_type IS NOT NULL AND trim(p.doc_type, ' ') NOT LIKE 'Z%'
GROUP BY 1, 2, 3
