-- Latest sale-issue and receipt day per key from 2026-01-01 to the cut-off 2026-02-15.
WITH m AS (SELECT DISTINCT * FROM stock_moves
           WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
             AND day BETWEEN '20260101' AND '20260215')
SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
       trim(item, ' ') AS item,
       max(CASE WHEN trim(move_type, ' ') = 'RV' THEN CAST(strptime(day, '%Y%m%d') AS DATE) END) AS last_issue,
       max(CASE WHEN trim(move_type, ' ') = 'EA' THEN CAST(strptime(day, '%Y%m%d') AS DATE) END) AS last_receipt
FROM m GROUP BY 1, 2, 3, 4
