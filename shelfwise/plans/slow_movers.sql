-- Stocked keys of the stored fact on 2026-01-28 that are not moving, threshold 0.05.
WITH d AS (SELECT * FROM rotation_facts WHERE day = DATE '2026-01-28' AND stock_available > 0),
r AS (
    SELECT d.company, d.store, d.warehouse, d.item, d.stock_available,
           CAST(coalesce((SELECT sum(f.qty_sold) FROM rotation_facts f WHERE f.company = d.company AND f.store = d.store
                   AND f.warehouse = d.warehouse AND f.item = d.item
                   AND f.day BETWEEN DATE '2026-01-28' - 89 AND DATE '2026-01-28'), 0) AS DECIMAL(18,4)) AS sold_90,
           d.last_sale_pos,
           EXISTS (SELECT 1 FROM rotation_facts f WHERE f.company = d.company AND f.store = d.store
                   AND f.warehouse = d.warehouse AND f.item = d.item AND f.day < DATE '2026-01-28' AND f.qty_sold > 0) AS sold_before
    FROM d
),
x AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN sold_90 = 0 THEN 'no_sales_90d' END,
        CASE WHEN last_sale_pos < DATE '2026-01-28' - 90 THEN 'stale_last_sale' END,
        CASE WHEN last_sale_pos IS NULL AND NOT sold_before THEN 'never_sold' END,
        CASE WHEN CAST(sold_90 AS DOUBLE) / CAST(stock_available AS DOUBLE) < 0.05 THEN 'low_ratio' END],
        lambda v: v IS NOT NULL)) AS reasons
    FROM r
)
SELECT company, store, warehouse, item, stock_available, sold_90, reasons FROM x WHERE len(reasons) > 0
