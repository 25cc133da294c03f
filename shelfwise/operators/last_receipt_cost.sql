-- Latest receipt day per key and the highest unit cost of that day's receipts.
WITH m AS (
    SELECT DISTINCT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, unit_cost, move_id
    FROM stock_moves
    WHERE trim(move_type, ' ') = 'EA' AND regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
last AS (SELECT company, store, warehouse, item, max(day) AS receipt_day FROM m GROUP BY 1, 2, 3, 4)
SELECT l.company, l.store, l.warehouse, l.item, l.receipt_day, max(m.unit_cost) AS unit_cost
FROM last l JOIN m USING (company, store, warehouse, item)
WHERE m.day = l.receipt_day
GROUP BY 1, 2, 3, 4, 5
