-- Cost of goods sold per key and valid day from deduplicated sale-issue movements.
WITH m AS (SELECT DISTINCT * FROM stock_moves)
SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
       trim(item, ' ') AS item, CAST(strptime(day, '%Y%m%d') AS DATE) AS day,
       CAST(sum(qty) AS DECIMAL(18,4)) AS qty, CAST(sum(coalesce(cost, 0)) AS DECIMAL(18,4)) AS cogs
FROM m
WHERE trim(move_type, ' ') = 'RV' AND regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
