-- Referential audit counts.
WITH i AS (SELECT trim(item, ' ') AS item, trim(line1, ' ') AS line1, trim(category, ' ') AS category,
                  trim(criterion, ' ') AS criterion FROM item_master),
l AS (SELECT trim(code, ' ') AS code, trim(category, ' ') AS category, level FROM product_lines)
SELECT 'item_no_line' AS "check", count(DISTINCT item) AS n FROM i
 WHERE line1 IS NULL OR NOT EXISTS (SELECT 1 FROM l WHERE l.code = i.line1 AND l.category = i.category)
UNION ALL SELECT 'item_no_criterion', count(DISTINCT item) FROM i WHERE criterion IS NULL
UNION ALL SELECT 'sold_no_stock', count(*) FROM (
    SELECT DISTINCT trim(company, ' ') c, trim(store, ' ') s, trim(item, ' ') i FROM pos_lines
    EXCEPT SELECT DISTINCT trim(company, ' '), trim(store, ' '), trim(item, ' ') FROM stock_snapshots)
UNION ALL SELECT 'dup_line_code', count(*) FROM (SELECT code, category, level FROM l GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'dup_warehouse', count(*) FROM (
    SELECT trim(company, ' '), trim(warehouse, ' ') FROM store_master GROUP BY ALL HAVING count(*) > 1)
